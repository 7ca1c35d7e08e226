-- Global popularity of each counterparty number: calls, share, direction counts, callers, active days.
WITH k AS (
    SELECT call_opp_num,
           count(*) AS calls,
           count(CASE WHEN call_in_out = 0 THEN 1 END) AS out_calls,
           count(CASE WHEN call_in_out = 1 THEN 1 END) AS in_calls,
           count(DISTINCT uid) AS users,
           count(DISTINCT call_start_time // 1000000) AS active_days
    FROM call_log WHERE call_opp_num IS NOT NULL GROUP BY call_opp_num
)
SELECT call_opp_num, CAST(calls AS BIGINT) AS calls,
       calls / CAST(sum(calls) OVER () AS DOUBLE) AS share,
       CAST(out_calls AS BIGINT) AS out_calls, CAST(in_calls AS BIGINT) AS in_calls,
       CAST(users AS BIGINT) AS users, CAST(active_days AS BIGINT) AS active_days
FROM k
