-- Popularity of each site or app name within its type: rows, share, distinct users and totals.
WITH g AS (
    SELECT wa_type, wa_name, count(*) AS rows, count(DISTINCT uid) AS users,
           coalesce(sum(visit_cnt), 0) AS total_cnt, coalesce(sum(visit_dura), 0) AS total_time,
           coalesce(sum(down_flow), 0) AS total_down_flow, coalesce(sum(up_flow), 0) AS total_up_flow
    FROM web_log WHERE wa_type IS NOT NULL AND wa_name IS NOT NULL GROUP BY wa_type, wa_name
),
t AS (SELECT wa_type, count(*) AS n FROM web_log WHERE wa_name IS NOT NULL GROUP BY wa_type)
SELECT g.wa_type, g.wa_name, CAST(g.rows AS BIGINT) AS rows, g.rows / CAST(t.n AS DOUBLE) AS share,
       CAST(users AS BIGINT) AS users, CAST(total_cnt AS BIGINT) AS total_cnt, CAST(total_time AS BIGINT) AS total_time,
       CAST(total_down_flow AS BIGINT) AS total_down_flow, CAST(total_up_flow AS BIGINT) AS total_up_flow
FROM g JOIN t USING (wa_type)
