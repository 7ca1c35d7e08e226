-- Per subscriber largest and mean gap between consecutive distinct active call days (horizon 45).
WITH d AS (
    SELECT DISTINCT uid, call_start_time // 1000000 AS day FROM call_log
),
g AS (
    SELECT uid, day, day - lag(day) OVER (PARTITION BY uid ORDER BY day) AS gap FROM d
),
a AS (
    SELECT uid, count(*) AS ndays, max(day) AS last_day, max(gap) AS mx, avg(gap) AS mean FROM g GROUP BY uid
)
SELECT s.uid,
       CAST(CASE WHEN ndays = 1 THEN greatest(45 - last_day, last_day - 1) ELSE mx END AS BIGINT) AS user_call_max_time_delta,
       CAST(CASE WHEN ndays = 1 THEN greatest(45 - last_day, last_day - 1) ELSE mean END AS DOUBLE) AS user_call_mean_time_delta
FROM subscribers s LEFT JOIN a USING (uid)
