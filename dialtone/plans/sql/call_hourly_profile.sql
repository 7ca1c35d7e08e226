-- Calls per subscriber in each hour of day 0..23, with mean, max, std and var across hours.
WITH e AS (
    SELECT uid, call_opp_num, call_opp_len,
           call_start_time // 1000000 AS day,
           (call_start_time // 10000) % 100 AS hour,
           ((call_end_time // 1000000) * 86400 + ((call_end_time // 10000) % 100) * 3600 + ((call_end_time // 100) % 100) * 60 + call_end_time % 100) - ((call_start_time // 1000000) * 86400 + ((call_start_time // 10000) % 100) * 3600 + ((call_start_time // 100) % 100) * 60 + call_start_time % 100) AS dur
    FROM call_log
),
eb AS (SELECT *, hour AS b FROM e),
users AS (SELECT DISTINCT uid FROM e),
cells AS (
    SELECT u.uid, g.b, CAST(count(eb.uid) AS DOUBLE) AS v
    FROM users u CROSS JOIN range(0, 24) AS g(b)
    LEFT JOIN eb ON eb.uid = u.uid AND eb.b = g.b
    GROUP BY u.uid, g.b
),
w AS (
    SELECT uid,
       max(CASE WHEN b = 0 THEN v END) AS user_call_2_num_at_hour_0,
       max(CASE WHEN b = 1 THEN v END) AS user_call_2_num_at_hour_1,
       max(CASE WHEN b = 2 THEN v END) AS user_call_2_num_at_hour_2,
       max(CASE WHEN b = 3 THEN v END) AS user_call_2_num_at_hour_3,
       max(CASE WHEN b = 4 THEN v END) AS user_call_2_num_at_hour_4,
       max(CASE WHEN b = 5 THEN v END) AS user_call_2_num_at_hour_5,
       max(CASE WHEN b = 6 THEN v END) AS user_call_2_num_at_hour_6,
       max(CASE WHEN b = 7 THEN v END) AS user_call_2_num_at_hour_7,
       max(CASE WHEN b = 8 THEN v END) AS user_call_2_num_at_hour_8,
       max(CASE WHEN b = 9 THEN v END) AS user_call_2_num_at_hour_9,
       max(CASE WHEN b = 10 THEN v END) AS user_call_2_num_at_hour_10,
       max(CASE WHEN b = 11 THEN v END) AS user_call_2_num_at_hour_11,
       max(CASE WHEN b = 12 THEN v END) AS user_call_2_num_at_hour_12,
       max(CASE WHEN b = 13 THEN v END) AS user_call_2_num_at_hour_13,
       max(CASE WHEN b = 14 THEN v END) AS user_call_2_num_at_hour_14,
       max(CASE WHEN b = 15 THEN v END) AS user_call_2_num_at_hour_15,
       max(CASE WHEN b = 16 THEN v END) AS user_call_2_num_at_hour_16,
       max(CASE WHEN b = 17 THEN v END) AS user_call_2_num_at_hour_17,
       max(CASE WHEN b = 18 THEN v END) AS user_call_2_num_at_hour_18,
       max(CASE WHEN b = 19 THEN v END) AS user_call_2_num_at_hour_19,
       max(CASE WHEN b = 20 THEN v END) AS user_call_2_num_at_hour_20,
       max(CASE WHEN b = 21 THEN v END) AS user_call_2_num_at_hour_21,
       max(CASE WHEN b = 22 THEN v END) AS user_call_2_num_at_hour_22,
       max(CASE WHEN b = 23 THEN v END) AS user_call_2_num_at_hour_23,
       CAST(avg(v) AS DOUBLE) AS user_call_2_num_at_hour_mean,
       CAST(max(v) AS DOUBLE) AS user_call_2_num_at_hour_max,
       CAST(stddev_pop(v) AS DOUBLE) AS user_call_2_num_at_hour_std,
       CAST(var_pop(v) AS DOUBLE) AS user_call_2_num_at_hour_var
    FROM cells GROUP BY uid
)
SELECT s.uid, w.user_call_2_num_at_hour_0, w.user_call_2_num_at_hour_1, w.user_call_2_num_at_hour_2, w.user_call_2_num_at_hour_3, w.user_call_2_num_at_hour_4, w.user_call_2_num_at_hour_5, w.user_call_2_num_at_hour_6, w.user_call_2_num_at_hour_7, w.user_call_2_num_at_hour_8, w.user_call_2_num_at_hour_9, w.user_call_2_num_at_hour_10, w.user_call_2_num_at_hour_11, w.user_call_2_num_at_hour_12, w.user_call_2_num_at_hour_13, w.user_call_2_num_at_hour_14, w.user_call_2_num_at_hour_15, w.user_call_2_num_at_hour_16, w.user_call_2_num_at_hour_17, w.user_call_2_num_at_hour_18, w.user_call_2_num_at_hour_19, w.user_call_2_num_at_hour_20, w.user_call_2_num_at_hour_21, w.user_call_2_num_at_hour_22, w.user_call_2_num_at_hour_23, w.user_call_2_num_at_hour_mean, w.user_call_2_num_at_hour_max, w.user_call_2_num_at_hour_std, w.user_call_2_num_at_hour_var
FROM subscribers s LEFT JOIN w USING (uid)
