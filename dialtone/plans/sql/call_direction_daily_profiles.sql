-- Outgoing and incoming calls per subscriber on each day 1..45, in long form.
WITH ev AS (
    SELECT uid, call_in_out, call_start_time // 1000000 AS day FROM call_log
),
cells AS (
    SELECT s.uid, 'user_call_0_num_at_day_' || CAST(g.b AS VARCHAR) AS feature, c.v AS value, g.b AS b, 'user_call_0_num_at_day' AS fam
    FROM subscribers s CROSS JOIN range(1, 46) AS g(b)
    LEFT JOIN (SELECT u.uid, g2.b, CAST(count(x.uid) AS DOUBLE) AS v
               FROM (SELECT DISTINCT uid FROM ev WHERE call_in_out = 0) u CROSS JOIN range(1, 46) AS g2(b)
               LEFT JOIN (SELECT *, day AS bk FROM ev WHERE call_in_out = 0) x ON x.uid = u.uid AND x.bk = g2.b
               GROUP BY u.uid, g2.b) c ON c.uid = s.uid AND c.b = g.b
    UNION ALL
    SELECT s.uid, 'user_call_1_num_at_day_' || CAST(g.b AS VARCHAR) AS feature, c.v AS value, g.b AS b, 'user_call_1_num_at_day' AS fam
    FROM subscribers s CROSS JOIN range(1, 46) AS g(b)
    LEFT JOIN (SELECT u.uid, g2.b, CAST(count(x.uid) AS DOUBLE) AS v
               FROM (SELECT DISTINCT uid FROM ev WHERE call_in_out = 1) u CROSS JOIN range(1, 46) AS g2(b)
               LEFT JOIN (SELECT *, day AS bk FROM ev WHERE call_in_out = 1) x ON x.uid = u.uid AND x.bk = g2.b
               GROUP BY u.uid, g2.b) c ON c.uid = s.uid AND c.b = g.b
),
stats AS (
    SELECT uid, fam, avg(value) AS mean, max(value) AS mx, stddev_pop(value) AS sd, var_pop(value) AS vr
    FROM cells GROUP BY uid, fam
)
SELECT uid, feature, value FROM cells
UNION ALL SELECT uid, fam || '_mean', CAST(mean AS DOUBLE) FROM stats
UNION ALL SELECT uid, fam || '_max', CAST(mx AS DOUBLE) FROM stats
UNION ALL SELECT uid, fam || '_std', CAST(sd AS DOUBLE) FROM stats
UNION ALL SELECT uid, fam || '_var', CAST(vr AS DOUBLE) FROM stats
