WITH distinct_reports AS (
  SELECT DISTINCT report_id, msg_id, verdict FROM sms_reports
)
SELECT report_id, msg_id, verdict,
  CASE WHEN msg_id NOT IN (SELECT msg_id FROM sms_inbound) THEN 'unknown_message' ELSE 'bad_verdict' END AS reason
FROM distinct_reports
WHERE msg_id NOT IN (SELECT msg_id FROM sms_inbound)
   OR lower(trim(verdict, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) NOT IN ('spam', '1', 'ham', 'not spam', '0')
   OR verdict IS NULL
