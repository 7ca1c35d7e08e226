WITH met AS (
  SELECT uid, call_opp_num AS contact FROM call_log WHERE call_opp_num IS NOT NULL
  UNION SELECT uid, sms_opp_num FROM sms_log WHERE sms_opp_num IS NOT NULL
),
sizes AS (SELECT uid, COUNT(*) AS n FROM met GROUP BY uid),
common AS (
  SELECT a.uid AS uid_a, b.uid AS uid_b, COUNT(*) AS shared
  FROM met a JOIN met b ON a.contact = b.contact AND a.uid < b.uid
  GROUP BY ALL
)
SELECT uid_a, uid_b, shared, a.n AS contacts_a, b.n AS contacts_b, shared / (a.n + b.n - shared) AS similarity
FROM common JOIN sizes a ON a.uid = uid_a JOIN sizes b ON b.uid = uid_b
WHERE 3 * shared >= a.n + b.n
