-- Calls per subscriber on each weekday 1..7 (day 1 is a Friday, day 0 counts as 6).
WITH e AS (
    SELECT uid, call_opp_num, call_opp_len,
           call_start_time // 1000000 AS day,
           (call_start_time // 10000) % 100 AS hour,
           ((call_end_time // 1000000) * 86400 + ((call_end_time // 10000) % 100) * 3600 + ((call_end_time // 100) % 100) * 60 + call_end_time % 100) - ((call_start_time // 1000000) * 86400 + ((call_start_time // 10000) % 100) * 3600 + ((call_start_time // 100) % 100) * 60 + call_start_time % 100) AS dur
    FROM call_log
),
eb AS (SELECT *, CASE WHEN day = 0 THEN 6 ELSE ((day + 3) % 7) + 1 END AS b FROM e),
users AS (SELECT DISTINCT uid FROM e),
cells AS (
    SELECT u.uid, g.b, CAST(count(eb.uid) AS DOUBLE) AS v
    FROM users u CROSS JOIN range(1, 8) AS g(b)
    LEFT JOIN eb ON eb.uid = u.uid AND eb.b = g.b
    GROUP BY u.uid, g.b
),
w AS (
    SELECT uid,
       max(CASE WHEN b = 1 THEN v END) AS user_call_2_num_at_weekday_1,
       max(CASE WHEN b = 2 THEN v END) AS user_call_2_num_at_weekday_2,
       max(CASE WHEN b = 3 THEN v END) AS user_call_2_num_at_weekday_3,
       max(CASE WHEN b = 4 THEN v END) AS user_call_2_num_at_weekday_4,
       max(CASE WHEN b = 5 THEN v END) AS user_call_2_num_at_weekday_5,
       max(CASE WHEN b = 6 THEN v END) AS user_call_2_num_at_weekday_6,
       max(CASE WHEN b = 7 THEN v END) AS user_call_2_num_at_weekday_7,
       CAST(avg(v) AS DOUBLE) AS user_call_2_num_at_weekday_mean,
       CAST(max(v) AS DOUBLE) AS user_call_2_num_at_weekday_max,
       CAST(stddev_pop(v) AS DOUBLE) AS user_call_2_num_at_weekday_std,
       CAST(var_pop(v) AS DOUBLE) AS user_call_2_num_at_weekday_var
    FROM cells GROUP BY uid
)
SELECT s.uid, w.user_call_2_num_at_weekday_1, w.user_call_2_num_at_weekday_2, w.user_call_2_num_at_weekday_3, w.user_call_2_num_at_weekday_4, w.user_call_2_num_at_weekday_5, w.user_call_2_num_at_weekday_6, w.user_call_2_num_at_weekday_7, w.user_call_2_num_at_weekday_mean, w.user_call_2_num_at_weekday_max, w.user_call_2_num_at_weekday_std, w.user_call_2_num_at_weekday_var
FROM subscribers s LEFT JOIN w USING (uid)
