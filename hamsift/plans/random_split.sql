-- Part 1 when the first 32 bits of md5('split:0:<msg_id>') fall in the top 20% of their range.
WITH trimmed AS (
  SELECT msg_id, trim(y, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM sms_labelled
), cast_rows AS (
  SELECT msg_id,
    CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)')
         THEN TRY_CAST(regexp_extract(t, '^([+-]?)', 1)
                       || CASE WHEN regexp_extract(t, '^[+-]?([0-9]*)', 1) = '' THEN '0'
                               ELSE regexp_extract(t, '^[+-]?([0-9]*)', 1) END AS INTEGER)
    END AS label
  FROM trimmed
)
SELECT msg_id,
  CASE WHEN ('0x' || substr(md5('split:0:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
       THEN 0 ELSE 1 END AS part
FROM cast_rows WHERE label IN (0, 1)
