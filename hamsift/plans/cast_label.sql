-- Lenient integer parse of the written class: trim, optional sign, digits, at most one '.', truncate.
WITH trimmed AS (
  SELECT msg_id, x, trim(y, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM sms_labelled
)
SELECT msg_id, x AS text,
  CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)')
       THEN TRY_CAST(regexp_extract(t, '^([+-]?)', 1)
                     || CASE WHEN regexp_extract(t, '^[+-]?([0-9]*)', 1) = '' THEN '0'
                             ELSE regexp_extract(t, '^[+-]?([0-9]*)', 1) END AS INTEGER)
  END AS label
FROM trimmed
