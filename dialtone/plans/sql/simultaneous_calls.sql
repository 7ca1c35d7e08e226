-- One row per subscriber, number and second on it.
WITH calls AS (
  SELECT uid, call_opp_num,
         call_start_time // 1000000 * 86400 + call_start_time // 10000 % 100 * 3600
         + call_start_time // 100 % 100 * 60 + call_start_time % 100 AS s,
         call_end_time // 1000000 * 86400 + call_end_time // 10000 % 100 * 3600
         + call_end_time // 100 % 100 * 60 + call_end_time % 100 AS e
  FROM call_log WHERE call_opp_num IS NOT NULL
),
seconds AS (SELECT DISTINCT uid, call_opp_num, unnest(range(s, e)) AS second FROM calls WHERE e > s),
present AS (SELECT call_opp_num, second, count(*) AS n FROM seconds GROUP BY ALL),
peaks AS (SELECT call_opp_num, max(n) AS peak FROM present GROUP BY ALL),
totals AS (
  SELECT uid, call_opp_num, count(*) AS talk, count(*) FILTER (n > 1) AS shared
  FROM seconds JOIN present USING (call_opp_num, second) GROUP BY ALL
)
SELECT uid, call_opp_num, coalesce(talk, 0) AS talk_seconds, coalesce(shared, 0) AS shared_seconds,
       coalesce(peak, 0) AS peak_subscribers
FROM (SELECT DISTINCT uid, call_opp_num FROM calls)
LEFT JOIN totals USING (uid, call_opp_num) LEFT JOIN peaks USING (call_opp_num)
