-- Per subscriber web and app usage: names, rows, days, totals, per-name peaks and name popularity.
WITH w AS (SELECT * FROM web_log),
share AS (
    SELECT wa_type, wa_name, count(*) / CAST(sum(count(*)) OVER (PARTITION BY wa_type) AS DOUBLE) AS sh
    FROM w WHERE wa_name IS NOT NULL AND wa_type IS NOT NULL GROUP BY wa_type, wa_name
),
u AS (
    SELECT uid,
           bool_or(wa_type = 0) AS has_web, bool_or(wa_type = 1) AS has_app,
           count(DISTINCT CASE WHEN wa_type = 0 THEN wa_name END) AS web_cate,
           count(DISTINCT CASE WHEN wa_type = 1 THEN wa_name END) AS app_cate,
           count(DISTINCT wa_name) AS wa_cate,
           count(date) AS num,
           count(CASE WHEN wa_type = 1 THEN date END) AS app_num,
           count(CASE WHEN wa_type = 0 THEN date END) AS web_num,
           count(DISTINCT CASE WHEN wa_type = 1 THEN date END) AS app_day,
           count(DISTINCT CASE WHEN wa_type = 0 THEN date END) AS web_day,
           count(DISTINCT date) AS day_num,
           coalesce(sum(CASE WHEN wa_type = 1 THEN visit_cnt END), 0) AS app_total_cnt,
           coalesce(sum(CASE WHEN wa_type = 0 THEN visit_cnt END), 0) AS web_total_cnt,
           coalesce(sum(CASE WHEN wa_type = 1 THEN visit_dura END), 0) AS app_total_time,
           coalesce(sum(CASE WHEN wa_type = 0 THEN visit_dura END), 0) AS web_total_time,
           coalesce(sum(CASE WHEN wa_type = 1 THEN down_flow END), 0) AS app_down_flow,
           coalesce(sum(CASE WHEN wa_type = 0 THEN down_flow END), 0) AS web_down_flow,
           coalesce(sum(CASE WHEN wa_type = 1 THEN up_flow END), 0) AS app_up_flow,
           coalesce(sum(CASE WHEN wa_type = 0 THEN up_flow END), 0) AS web_up_flow
    FROM w GROUP BY uid
),
hot AS (
    SELECT w.uid,
           coalesce(sum(CASE WHEN a.sh IS NOT NULL THEN a.sh END), 0) AS app_hot,
           coalesce(sum(CASE WHEN b.sh IS NOT NULL THEN b.sh END), 0) AS web_hot
    FROM w
    LEFT JOIN share a ON a.wa_type = 1 AND a.wa_name = w.wa_name
    LEFT JOIN share b ON b.wa_type = 0 AND b.wa_name = w.wa_name
    GROUP BY w.uid
),
per_name AS (
    SELECT uid, wa_type, wa_name, coalesce(sum(visit_cnt), 0) AS c, coalesce(sum(visit_dura), 0) AS t,
           coalesce(sum(down_flow), 0) AS f
    FROM w WHERE wa_name IS NOT NULL AND wa_type IS NOT NULL GROUP BY uid, wa_type, wa_name
),
peaks AS (
    SELECT uid,
           max(CASE WHEN wa_type = 1 THEN c END) AS app_max_cnt, max(CASE WHEN wa_type = 0 THEN c END) AS web_max_cnt,
           max(CASE WHEN wa_type = 1 THEN t END) AS app_max_time, max(CASE WHEN wa_type = 0 THEN t END) AS web_max_time,
           max(CASE WHEN wa_type = 1 THEN f END) AS app_max_down, max(CASE WHEN wa_type = 0 THEN f END) AS web_max_down
    FROM per_name GROUP BY uid
)
SELECT s.uid,
       CAST(CASE WHEN has_web THEN web_cate END AS BIGINT) AS user_visit_web_cate_num,
       CAST(CASE WHEN has_app THEN app_cate END AS BIGINT) AS user_visit_app_cate_num,
       CAST(wa_cate AS BIGINT) AS user_visit_wa_cate_num,
       CAST(num AS BIGINT) AS user_visit_num,
       CAST(CASE WHEN has_app THEN app_num END AS BIGINT) AS user_visit_app_num,
       CAST(CASE WHEN has_web THEN web_num END AS BIGINT) AS user_visit_web_num,
       CAST(CASE WHEN has_app THEN app_day END AS BIGINT) AS user_visit_app_day_num,
       CAST(CASE WHEN has_web THEN web_day END AS BIGINT) AS user_visit_web_day_num,
       CAST(day_num AS BIGINT) AS user_visit_day_num,
       CAST(CASE WHEN has_app THEN app_total_cnt END AS BIGINT) AS user_visit_app_total_cnt,
       CAST(CASE WHEN has_web THEN web_total_cnt END AS BIGINT) AS user_visit_web_total_cnt,
       CAST(CASE WHEN has_app THEN app_total_time END AS BIGINT) AS user_visit_app_total_time,
       CAST(CASE WHEN has_web THEN web_total_time END AS BIGINT) AS user_visit_web_total_time,
       CAST(CASE WHEN has_app THEN app_down_flow END AS BIGINT) AS user_visit_app_down_flow,
       CAST(CASE WHEN has_web THEN web_down_flow END AS BIGINT) AS user_visit_web_down_flow,
       CAST(CASE WHEN has_app THEN app_up_flow END AS BIGINT) AS user_visit_app_up_flow,
       CAST(CASE WHEN has_web THEN web_up_flow END AS BIGINT) AS user_visit_web_up_flow,
       CAST(app_max_cnt AS BIGINT) AS user_visit_app_max_cnt,
       CAST(web_max_cnt AS BIGINT) AS user_visit_web_max_cnt,
       CAST(app_max_time AS BIGINT) AS user_visit_app_max_time,
       CAST(web_max_time AS BIGINT) AS user_visit_web_max_time,
       CAST(app_max_down AS BIGINT) AS user_visit_app_max_down_flow,
       CAST(web_max_down AS BIGINT) AS user_visit_web_max_down_flow,
       (coalesce(web_num, 0) + 1e-3) / (coalesce(num, 0) + 1e-3) AS user_visit_web_num_ratio,
       app_hot AS user_visit_app_hot_value,
       web_hot AS user_visit_web_hot_value,
       (CASE WHEN has_app THEN app_total_time ELSE 0 END + 1e-3) / (CASE WHEN has_app THEN app_total_cnt ELSE 0 END + 1e-3) AS user_visit_app_mean_time,
       (CASE WHEN has_web THEN web_total_time ELSE 0 END + 1e-3) / (CASE WHEN has_web THEN web_total_cnt ELSE 0 END + 1e-3) AS user_visit_web_mean_time
FROM subscribers s LEFT JOIN u USING (uid) LEFT JOIN hot USING (uid) LEFT JOIN peaks USING (uid)
