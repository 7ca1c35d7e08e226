WITH packed AS (
  SELECT uid, call_start_time AS t, 1 AS is_call, call_opp_num AS number FROM call_log
  UNION ALL SELECT uid, sms_start_time, 0, sms_opp_num FROM sms_log
),
events AS (
  SELECT *, t // 1000000 * 86400 + t // 10000 % 100 * 3600 + t // 100 % 100 * 60 + t % 100 AS sec FROM packed
),
marked AS (
  SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY uid ORDER BY sec) >= 600, true)::INT AS is_new FROM events
),
runs AS (
  SELECT *, sum(is_new) OVER (PARTITION BY uid ORDER BY sec RANGE UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT uid, CAST(min(sec) AS BIGINT) AS session_start, CAST(max(sec) AS BIGINT) AS session_end,
       CAST(sum(is_call) AS BIGINT) AS calls, CAST(sum(1 - is_call) AS BIGINT) AS messages,
       count(DISTINCT number) AS contacts
FROM runs GROUP BY uid, run
