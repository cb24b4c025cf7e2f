WITH trimmed AS (
  SELECT msg_id, y, trim(y, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM sms_labelled
), cast_rows AS (
  SELECT msg_id, y,
    CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)')
         THEN TRY_CAST(regexp_extract(t, '^([+-]?)', 1)
                       || CASE WHEN regexp_extract(t, '^[+-]?([0-9]*)', 1) = '' THEN '0'
                               ELSE regexp_extract(t, '^[+-]?([0-9]*)', 1) END AS INTEGER)
    END AS label
  FROM trimmed
)
SELECT msg_id, y,
  CASE WHEN y IS NULL THEN 'null_label' WHEN label IS NULL THEN 'bad_label' ELSE 'other_class' END AS reason
FROM cast_rows
WHERE label IS NULL OR label NOT IN (0, 1)
