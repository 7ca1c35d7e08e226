WITH met AS (
  SELECT uid, call_opp_num AS contact, call_start_time // 1000000 AS day FROM call_log
  UNION SELECT uid, sms_opp_num, sms_start_time // 1000000 FROM sms_log
)
SELECT s.uid, CAST(d.day AS INT) AS day, COUNT(DISTINCT m.contact) AS contacts
FROM subscribers s CROSS JOIN range(1, 46) d(day)
LEFT JOIN met m ON m.uid = s.uid AND m.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
