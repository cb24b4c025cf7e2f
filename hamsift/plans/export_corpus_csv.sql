-- Catalog rows whose bytes are valid UTF-8, as the exported CSV reads back: empty text becomes null.
SELECT CASE WHEN octet_length(sms) = 0 THEN NULL ELSE decode(sms) END AS x, CAST(label AS VARCHAR) AS y
FROM sms_catalog WHERE try(decode(sms)) IS NOT NULL
