-- Calls per subscriber on each weekday (day 1 is a Friday), day 0 left uncounted.
WITH cells AS (
    SELECT u.uid, g.b, CAST(count(c.uid) AS DOUBLE) AS v
    FROM (SELECT DISTINCT uid FROM call_log) u CROSS JOIN range(1, 8) AS g(b)
    LEFT JOIN call_log c ON c.uid = u.uid AND c.call_start_time >= 1000000
                        AND ((c.call_start_time // 1000000) + 3) % 7 + 1 = g.b
    GROUP BY u.uid, g.b
)
SELECT s.uid,
       max(CASE WHEN b = 1 THEN v END) AS user_call_nums_at_weekday_1,
       max(CASE WHEN b = 2 THEN v END) AS user_call_nums_at_weekday_2,
       max(CASE WHEN b = 3 THEN v END) AS user_call_nums_at_weekday_3,
       max(CASE WHEN b = 4 THEN v END) AS user_call_nums_at_weekday_4,
       max(CASE WHEN b = 5 THEN v END) AS user_call_nums_at_weekday_5,
       max(CASE WHEN b = 6 THEN v END) AS user_call_nums_at_weekday_6,
       max(CASE WHEN b = 7 THEN v END) AS user_call_nums_at_weekday_7,
       max(v) AS user_call_nums_at_weekday_max, min(v) AS user_call_nums_at_weekday_min,
       avg(v) AS user_call_nums_at_weekday_mean, stddev_pop(v) AS user_call_nums_at_weekday_std
FROM subscribers s LEFT JOIN cells USING (uid) GROUP BY s.uid
