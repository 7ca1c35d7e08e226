-- Per subscriber statistics of the seconds between consecutive call starts (ties kept).
WITH t AS (
    SELECT uid,
           (call_start_time // 1000000) * 86400 + ((call_start_time // 10000) % 100) * 3600
             + ((call_start_time // 100) % 100) * 60 + call_start_time % 100 AS sec
    FROM call_log
),
g AS (
    SELECT uid, sec - lag(sec) OVER (PARTITION BY uid ORDER BY sec) AS gap FROM t
),
a AS (
    SELECT uid, count(*) AS n, min(gap) AS mn, max(gap) AS mx, avg(gap) AS mean,
           quantile_cont(gap, 0.5) AS med, stddev_pop(gap) AS sd,
           count(CASE WHEN gap = 0 THEN 1 END) AS zeros
    FROM g GROUP BY uid
)
SELECT s.uid,
       CAST(CASE WHEN n = 1 THEN -1 ELSE mn END AS BIGINT) AS user_call_during_min,
       CAST(CASE WHEN n = 1 THEN -1 ELSE mx END AS BIGINT) AS user_call_during_max,
       CAST(CASE WHEN n = 1 THEN -1 ELSE zeros + 1 END AS BIGINT) AS user_call_during_zero,
       CAST(CASE WHEN n = 1 THEN -1 ELSE mean END AS DOUBLE) AS user_call_during_mean,
       CAST(CASE WHEN n = 1 THEN -1 ELSE med END AS DOUBLE) AS user_call_during_median,
       CAST(CASE WHEN n = 1 THEN -1 ELSE sd END AS DOUBLE) AS user_call_during_std
FROM subscribers s LEFT JOIN a USING (uid)
