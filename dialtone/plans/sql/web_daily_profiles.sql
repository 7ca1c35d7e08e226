-- Daily web and app rows, time online and download per type, and all-type upload, days 1..45, in long form.
WITH ev AS (
    SELECT uid, wa_type, date, visit_dura, down_flow, up_flow FROM web_log
),
cells AS (
    SELECT s.uid, 'user_visit_0_num_at_day_' || CAST(g.b AS VARCHAR) AS feature, c.v AS value, g.b AS b, 'user_visit_0_num_at_day' AS fam
    FROM subscribers s CROSS JOIN range(1, 46) AS g(b)
    LEFT JOIN (SELECT u.uid, g2.b, CAST(count(x.uid) AS DOUBLE) AS v
               FROM (SELECT DISTINCT uid FROM ev WHERE wa_type = 0 AND date IS NOT NULL) u CROSS JOIN range(1, 46) AS g2(b)
               LEFT JOIN (SELECT *, date AS bk FROM ev WHERE wa_type = 0 AND date IS NOT NULL) x ON x.uid = u.uid AND x.bk = g2.b
               GROUP BY u.uid, g2.b) c ON c.uid = s.uid AND c.b = g.b
    UNION ALL
    SELECT s.uid, 'user_visit_0_time_at_day_' || CAST(g.b AS VARCHAR) AS feature, c.v AS value, g.b AS b, 'user_visit_0_time_at_day' AS fam
    FROM subscribers s CROSS JOIN range(1, 46) AS g(b)
    LEFT JOIN (SELECT u.uid, g2.b, CAST(coalesce(sum(x.visit_dura), 0) AS DOUBLE) AS v
               FROM (SELECT DISTINCT uid FROM ev WHERE wa_type = 0 AND date IS NOT NULL) u CROSS JOIN range(1, 46) AS g2(b)
               LEFT JOIN (SELECT *, date AS bk FROM ev WHERE wa_type = 0 AND date IS NOT NULL) x ON x.uid = u.uid AND x.bk = g2.b
               GROUP BY u.uid, g2.b) c ON c.uid = s.uid AND c.b = g.b
    UNION ALL
    SELECT s.uid, 'user_visit_0_flow_at_day_' || CAST(g.b AS VARCHAR) AS feature, c.v AS value, g.b AS b, 'user_visit_0_flow_at_day' AS fam
    FROM subscribers s CROSS JOIN range(1, 46) AS g(b)
    LEFT JOIN (SELECT u.uid, g2.b, CAST(coalesce(sum(x.down_flow), 0) AS DOUBLE) AS v
               FROM (SELECT DISTINCT uid FROM ev WHERE wa_type = 0 AND date IS NOT NULL) u CROSS JOIN range(1, 46) AS g2(b)
               LEFT JOIN (SELECT *, date AS bk FROM ev WHERE wa_type = 0 AND date IS NOT NULL) x ON x.uid = u.uid AND x.bk = g2.b
               GROUP BY u.uid, g2.b) c ON c.uid = s.uid AND c.b = g.b
    UNION ALL
    SELECT s.uid, 'user_visit_1_num_at_day_' || CAST(g.b AS VARCHAR) AS feature, c.v AS value, g.b AS b, 'user_visit_1_num_at_day' AS fam
    FROM subscribers s CROSS JOIN range(1, 46) AS g(b)
    LEFT JOIN (SELECT u.uid, g2.b, CAST(count(x.uid) AS DOUBLE) AS v
               FROM (SELECT DISTINCT uid FROM ev WHERE wa_type = 1 AND date IS NOT NULL) u CROSS JOIN range(1, 46) AS g2(b)
               LEFT JOIN (SELECT *, date AS bk FROM ev WHERE wa_type = 1 AND date IS NOT NULL) x ON x.uid = u.uid AND x.bk = g2.b
               GROUP BY u.uid, g2.b) c ON c.uid = s.uid AND c.b = g.b
    UNION ALL
    SELECT s.uid, 'user_visit_1_time_at_day_' || CAST(g.b AS VARCHAR) AS feature, c.v AS value, g.b AS b, 'user_visit_1_time_at_day' AS fam
    FROM subscribers s CROSS JOIN range(1, 46) AS g(b)
    LEFT JOIN (SELECT u.uid, g2.b, CAST(coalesce(sum(x.visit_dura), 0) AS DOUBLE) AS v
               FROM (SELECT DISTINCT uid FROM ev WHERE wa_type = 1 AND date IS NOT NULL) u CROSS JOIN range(1, 46) AS g2(b)
               LEFT JOIN (SELECT *, date AS bk FROM ev WHERE wa_type = 1 AND date IS NOT NULL) x ON x.uid = u.uid AND x.bk = g2.b
               GROUP BY u.uid, g2.b) c ON c.uid = s.uid AND c.b = g.b
    UNION ALL
    SELECT s.uid, 'user_visit_1_flow_at_day_' || CAST(g.b AS VARCHAR) AS feature, c.v AS value, g.b AS b, 'user_visit_1_flow_at_day' AS fam
    FROM subscribers s CROSS JOIN range(1, 46) AS g(b)
    LEFT JOIN (SELECT u.uid, g2.b, CAST(coalesce(sum(x.down_flow), 0) AS DOUBLE) AS v
               FROM (SELECT DISTINCT uid FROM ev WHERE wa_type = 1 AND date IS NOT NULL) u CROSS JOIN range(1, 46) AS g2(b)
               LEFT JOIN (SELECT *, date AS bk FROM ev WHERE wa_type = 1 AND date IS NOT NULL) x ON x.uid = u.uid AND x.bk = g2.b
               GROUP BY u.uid, g2.b) c ON c.uid = s.uid AND c.b = g.b
    UNION ALL
    SELECT s.uid, 'user_visit_2_up_flow_at_day_' || CAST(g.b AS VARCHAR) AS feature, c.v AS value, g.b AS b, 'user_visit_2_up_flow_at_day' AS fam
    FROM subscribers s CROSS JOIN range(1, 46) AS g(b)
    LEFT JOIN (SELECT u.uid, g2.b, CAST(coalesce(sum(x.up_flow), 0) AS DOUBLE) AS v
               FROM (SELECT DISTINCT uid FROM ev WHERE date IS NOT NULL) u CROSS JOIN range(1, 46) AS g2(b)
               LEFT JOIN (SELECT *, date AS bk FROM ev WHERE date IS NOT NULL) x ON x.uid = u.uid AND x.bk = g2.b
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
