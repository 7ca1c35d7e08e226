-- Distinct counterparties a subscriber exchanges messages with in each hour of day.
WITH cells AS (
    SELECT u.uid, g.b, CAST(count(DISTINCT m.sms_opp_num) AS DOUBLE) AS v
    FROM (SELECT DISTINCT uid FROM sms_log) u CROSS JOIN range(0, 24) AS g(b)
    LEFT JOIN sms_log m ON m.uid = u.uid AND (m.sms_start_time // 10000) % 100 = g.b
    GROUP BY u.uid, g.b
)
SELECT s.uid,
       max(CASE WHEN b = 0 THEN v END) AS user_sms_2_different_people_num_at_hour_0,
       max(CASE WHEN b = 1 THEN v END) AS user_sms_2_different_people_num_at_hour_1,
       max(CASE WHEN b = 2 THEN v END) AS user_sms_2_different_people_num_at_hour_2,
       max(CASE WHEN b = 3 THEN v END) AS user_sms_2_different_people_num_at_hour_3,
       max(CASE WHEN b = 4 THEN v END) AS user_sms_2_different_people_num_at_hour_4,
       max(CASE WHEN b = 5 THEN v END) AS user_sms_2_different_people_num_at_hour_5,
       max(CASE WHEN b = 6 THEN v END) AS user_sms_2_different_people_num_at_hour_6,
       max(CASE WHEN b = 7 THEN v END) AS user_sms_2_different_people_num_at_hour_7,
       max(CASE WHEN b = 8 THEN v END) AS user_sms_2_different_people_num_at_hour_8,
       max(CASE WHEN b = 9 THEN v END) AS user_sms_2_different_people_num_at_hour_9,
       max(CASE WHEN b = 10 THEN v END) AS user_sms_2_different_people_num_at_hour_10,
       max(CASE WHEN b = 11 THEN v END) AS user_sms_2_different_people_num_at_hour_11,
       max(CASE WHEN b = 12 THEN v END) AS user_sms_2_different_people_num_at_hour_12,
       max(CASE WHEN b = 13 THEN v END) AS user_sms_2_different_people_num_at_hour_13,
       max(CASE WHEN b = 14 THEN v END) AS user_sms_2_different_people_num_at_hour_14,
       max(CASE WHEN b = 15 THEN v END) AS user_sms_2_different_people_num_at_hour_15,
       max(CASE WHEN b = 16 THEN v END) AS user_sms_2_different_people_num_at_hour_16,
       max(CASE WHEN b = 17 THEN v END) AS user_sms_2_different_people_num_at_hour_17,
       max(CASE WHEN b = 18 THEN v END) AS user_sms_2_different_people_num_at_hour_18,
       max(CASE WHEN b = 19 THEN v END) AS user_sms_2_different_people_num_at_hour_19,
       max(CASE WHEN b = 20 THEN v END) AS user_sms_2_different_people_num_at_hour_20,
       max(CASE WHEN b = 21 THEN v END) AS user_sms_2_different_people_num_at_hour_21,
       max(CASE WHEN b = 22 THEN v END) AS user_sms_2_different_people_num_at_hour_22,
       max(CASE WHEN b = 23 THEN v END) AS user_sms_2_different_people_num_at_hour_23,
       avg(v) AS user_sms_2_different_people_num_at_hour_mean, max(v) AS user_sms_2_different_people_num_at_hour_max,
       stddev_pop(v) AS user_sms_2_different_people_num_at_hour_std,
       var_pop(v) AS user_sms_2_different_people_num_at_hour_var
FROM subscribers s LEFT JOIN cells USING (uid) GROUP BY s.uid
