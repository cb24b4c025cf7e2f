WITH readable AS (
  SELECT DISTINCT report_id, msg_id, reported_at,
    CASE WHEN lower(trim(verdict, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('spam', '1') THEN 1
         WHEN lower(trim(verdict, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('ham', 'not spam', '0') THEN 0
    END AS label
  FROM sms_reports
), valid AS (
  SELECT * FROM readable
  WHERE label IS NOT NULL AND msg_id IN (SELECT msg_id FROM sms_inbound)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY reported_at DESC, report_id DESC) AS rn,
         count(*) OVER (PARTITION BY msg_id) AS reports
  FROM valid
)
SELECT msg_id, label, reports, reported_at AS decided_at FROM ranked WHERE rn = 1
