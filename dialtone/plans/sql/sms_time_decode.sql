-- Each message row with decoded day, hour, day-hour, absolute seconds, weekday and week.
WITH m AS (
    SELECT *, CAST(sms_start_time // 1000000 AS INTEGER) AS day,
           CAST((sms_start_time // 10000) % 100 AS INTEGER) AS hour
    FROM sms_log
)
SELECT uid, sms_opp_num, sms_opp_head, sms_opp_len, sms_start_time, sms_in_out, day, hour,
       CAST(day * 100 + hour AS INTEGER) AS day_hour,
       CAST(day * 86400 + hour * 3600 + ((sms_start_time // 100) % 100) * 60 + sms_start_time % 100 AS BIGINT) AS start_sec,
       CAST(CASE WHEN day = 0 THEN 6 ELSE ((day + 3) % 7) + 1 END AS INTEGER) AS weekday,
       CAST(day // 7 + 1 AS INTEGER) AS week
FROM m
