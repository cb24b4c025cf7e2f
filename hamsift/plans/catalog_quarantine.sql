-- Catalog rows whose bytes do not decode as UTF-8.
SELECT idx FROM sms_catalog WHERE try(decode(sms)) IS NULL
