-- Each call row with decoded start day, hour, day-hour, absolute seconds, duration, weekday and week.
WITH c AS (
    SELECT *,
           CAST(call_start_time // 1000000 AS INTEGER) AS start_day,
           CAST((call_start_time // 10000) % 100 AS INTEGER) AS start_hour,
           (call_start_time // 1000000) * 86400 + ((call_start_time // 10000) % 100) * 3600
             + ((call_start_time // 100) % 100) * 60 + call_start_time % 100 AS s_sec,
           (call_end_time // 1000000) * 86400 + ((call_end_time // 10000) % 100) * 3600
             + ((call_end_time // 100) % 100) * 60 + call_end_time % 100 AS e_sec
    FROM call_log
)
SELECT uid, call_opp_num, call_opp_head, call_opp_len, call_start_time, call_end_time, call_type, call_in_out,
       start_day, start_hour, CAST(start_day * 100 + start_hour AS INTEGER) AS day_hour,
       CAST(s_sec AS BIGINT) AS start_sec, CAST(e_sec AS BIGINT) AS end_sec, CAST(e_sec - s_sec AS BIGINT) AS duration,
       CAST(CASE WHEN start_day = 0 THEN 6 ELSE ((start_day + 3) % 7) + 1 END AS INTEGER) AS weekday,
       CAST(start_day // 7 + 1 AS INTEGER) AS week
FROM c
