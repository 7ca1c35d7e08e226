WITH events AS (
  SELECT uid, call_in_out AS in_out, call_start_time // 1000000 AS day, call_opp_head AS head, 1 AS call, 0 AS message
  FROM call_log
  UNION ALL
  SELECT uid, sms_in_out, sms_start_time // 1000000, CAST(sms_opp_head AS VARCHAR), 0, 1 FROM sms_log
),
described AS (
  SELECT uid, split, in_out, CAST(CASE WHEN day = 0 THEN 6 ELSE (day + 3) % 7 + 1 END AS INT) AS weekday,
         COALESCE(carrier, 0) AS carrier, call, message
  FROM events LEFT JOIN subscribers USING (uid) LEFT JOIN carrier_prefixes ON CAST(prefix AS VARCHAR) = head
)
SELECT CAST(GROUPING(split, in_out, weekday, carrier) AS INT) AS level, split, in_out, weekday, carrier,
       CAST(SUM(call) AS BIGINT) AS calls, CAST(SUM(message) AS BIGINT) AS messages, COUNT(DISTINCT uid) AS users
FROM described
GROUP BY CUBE (split, in_out, weekday, carrier)
