-- Calls per subscriber on each day 1..45, with mean, max, std and var across days.
WITH e AS (
    SELECT uid, call_opp_num, call_opp_len,
           call_start_time // 1000000 AS day,
           (call_start_time // 10000) % 100 AS hour,
           ((call_end_time // 1000000) * 86400 + ((call_end_time // 10000) % 100) * 3600 + ((call_end_time // 100) % 100) * 60 + call_end_time % 100) - ((call_start_time // 1000000) * 86400 + ((call_start_time // 10000) % 100) * 3600 + ((call_start_time // 100) % 100) * 60 + call_start_time % 100) AS dur
    FROM call_log
),
eb AS (SELECT *, day AS b FROM e),
users AS (SELECT DISTINCT uid FROM e),
cells AS (
    SELECT u.uid, g.b, CAST(count(eb.uid) AS DOUBLE) AS v
    FROM users u CROSS JOIN range(1, 46) AS g(b)
    LEFT JOIN eb ON eb.uid = u.uid AND eb.b = g.b
    GROUP BY u.uid, g.b
),
w AS (
    SELECT uid,
       max(CASE WHEN b = 1 THEN v END) AS user_call_2_num_at_day_1,
       max(CASE WHEN b = 2 THEN v END) AS user_call_2_num_at_day_2,
       max(CASE WHEN b = 3 THEN v END) AS user_call_2_num_at_day_3,
       max(CASE WHEN b = 4 THEN v END) AS user_call_2_num_at_day_4,
       max(CASE WHEN b = 5 THEN v END) AS user_call_2_num_at_day_5,
       max(CASE WHEN b = 6 THEN v END) AS user_call_2_num_at_day_6,
       max(CASE WHEN b = 7 THEN v END) AS user_call_2_num_at_day_7,
       max(CASE WHEN b = 8 THEN v END) AS user_call_2_num_at_day_8,
       max(CASE WHEN b = 9 THEN v END) AS user_call_2_num_at_day_9,
       max(CASE WHEN b = 10 THEN v END) AS user_call_2_num_at_day_10,
       max(CASE WHEN b = 11 THEN v END) AS user_call_2_num_at_day_11,
       max(CASE WHEN b = 12 THEN v END) AS user_call_2_num_at_day_12,
       max(CASE WHEN b = 13 THEN v END) AS user_call_2_num_at_day_13,
       max(CASE WHEN b = 14 THEN v END) AS user_call_2_num_at_day_14,
       max(CASE WHEN b = 15 THEN v END) AS user_call_2_num_at_day_15,
       max(CASE WHEN b = 16 THEN v END) AS user_call_2_num_at_day_16,
       max(CASE WHEN b = 17 THEN v END) AS user_call_2_num_at_day_17,
       max(CASE WHEN b = 18 THEN v END) AS user_call_2_num_at_day_18,
       max(CASE WHEN b = 19 THEN v END) AS user_call_2_num_at_day_19,
       max(CASE WHEN b = 20 THEN v END) AS user_call_2_num_at_day_20,
       max(CASE WHEN b = 21 THEN v END) AS user_call_2_num_at_day_21,
       max(CASE WHEN b = 22 THEN v END) AS user_call_2_num_at_day_22,
       max(CASE WHEN b = 23 THEN v END) AS user_call_2_num_at_day_23,
       max(CASE WHEN b = 24 THEN v END) AS user_call_2_num_at_day_24,
       max(CASE WHEN b = 25 THEN v END) AS user_call_2_num_at_day_25,
       max(CASE WHEN b = 26 THEN v END) AS user_call_2_num_at_day_26,
       max(CASE WHEN b = 27 THEN v END) AS user_call_2_num_at_day_27,
       max(CASE WHEN b = 28 THEN v END) AS user_call_2_num_at_day_28,
       max(CASE WHEN b = 29 THEN v END) AS user_call_2_num_at_day_29,
       max(CASE WHEN b = 30 THEN v END) AS user_call_2_num_at_day_30,
       max(CASE WHEN b = 31 THEN v END) AS user_call_2_num_at_day_31,
       max(CASE WHEN b = 32 THEN v END) AS user_call_2_num_at_day_32,
       max(CASE WHEN b = 33 THEN v END) AS user_call_2_num_at_day_33,
       max(CASE WHEN b = 34 THEN v END) AS user_call_2_num_at_day_34,
       max(CASE WHEN b = 35 THEN v END) AS user_call_2_num_at_day_35,
       max(CASE WHEN b = 36 THEN v END) AS user_call_2_num_at_day_36,
       max(CASE WHEN b = 37 THEN v END) AS user_call_2_num_at_day_37,
       max(CASE WHEN b = 38 THEN v END) AS user_call_2_num_at_day_38,
       max(CASE WHEN b = 39 THEN v END) AS user_call_2_num_at_day_39,
       max(CASE WHEN b = 40 THEN v END) AS user_call_2_num_at_day_40,
       max(CASE WHEN b = 41 THEN v END) AS user_call_2_num_at_day_41,
       max(CASE WHEN b = 42 THEN v END) AS user_call_2_num_at_day_42,
       max(CASE WHEN b = 43 THEN v END) AS user_call_2_num_at_day_43,
       max(CASE WHEN b = 44 THEN v END) AS user_call_2_num_at_day_44,
       max(CASE WHEN b = 45 THEN v END) AS user_call_2_num_at_day_45,
       CAST(avg(v) AS DOUBLE) AS user_call_2_num_at_day_mean,
       CAST(max(v) AS DOUBLE) AS user_call_2_num_at_day_max,
       CAST(stddev_pop(v) AS DOUBLE) AS user_call_2_num_at_day_std,
       CAST(var_pop(v) AS DOUBLE) AS user_call_2_num_at_day_var
    FROM cells GROUP BY uid
)
SELECT s.uid, w.user_call_2_num_at_day_1, w.user_call_2_num_at_day_2, w.user_call_2_num_at_day_3, w.user_call_2_num_at_day_4, w.user_call_2_num_at_day_5, w.user_call_2_num_at_day_6, w.user_call_2_num_at_day_7, w.user_call_2_num_at_day_8, w.user_call_2_num_at_day_9, w.user_call_2_num_at_day_10, w.user_call_2_num_at_day_11, w.user_call_2_num_at_day_12, w.user_call_2_num_at_day_13, w.user_call_2_num_at_day_14, w.user_call_2_num_at_day_15, w.user_call_2_num_at_day_16, w.user_call_2_num_at_day_17, w.user_call_2_num_at_day_18, w.user_call_2_num_at_day_19, w.user_call_2_num_at_day_20, w.user_call_2_num_at_day_21, w.user_call_2_num_at_day_22, w.user_call_2_num_at_day_23, w.user_call_2_num_at_day_24, w.user_call_2_num_at_day_25, w.user_call_2_num_at_day_26, w.user_call_2_num_at_day_27, w.user_call_2_num_at_day_28, w.user_call_2_num_at_day_29, w.user_call_2_num_at_day_30, w.user_call_2_num_at_day_31, w.user_call_2_num_at_day_32, w.user_call_2_num_at_day_33, w.user_call_2_num_at_day_34, w.user_call_2_num_at_day_35, w.user_call_2_num_at_day_36, w.user_call_2_num_at_day_37, w.user_call_2_num_at_day_38, w.user_call_2_num_at_day_39, w.user_call_2_num_at_day_40, w.user_call_2_num_at_day_41, w.user_call_2_num_at_day_42, w.user_call_2_num_at_day_43, w.user_call_2_num_at_day_44, w.user_call_2_num_at_day_45, w.user_call_2_num_at_day_mean, w.user_call_2_num_at_day_max, w.user_call_2_num_at_day_std, w.user_call_2_num_at_day_var
FROM subscribers s LEFT JOIN w USING (uid)
