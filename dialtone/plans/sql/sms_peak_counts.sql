-- Per subscriber busiest day, second, day-hour and prefix message counts.
WITH m AS (SELECT *, sms_start_time // 1000000 AS day, sms_start_time // 10000 AS dh FROM sms_log),
d AS (
    SELECT uid, max(n) AS mx, max(n_out) AS mx_out, max(n_in) AS mx_in FROM (
        SELECT uid, day, count(sms_opp_len) AS n,
               CASE WHEN bool_or(sms_in_out = 0) THEN count(CASE WHEN sms_in_out = 0 THEN sms_opp_len END) END AS n_out,
               CASE WHEN bool_or(sms_in_out = 1) THEN count(CASE WHEN sms_in_out = 1 THEN sms_opp_len END) END AS n_in
        FROM m GROUP BY uid, day) GROUP BY uid
),
t AS (SELECT uid, max(n) AS mx FROM (SELECT uid, sms_start_time, count(sms_opp_len) AS n FROM m GROUP BY uid, sms_start_time) GROUP BY uid),
h AS (SELECT uid, max(n) AS mx FROM (SELECT uid, dh, count(*) AS n FROM m GROUP BY uid, dh) GROUP BY uid),
p AS (
    SELECT uid, max(n) AS mx, min(n) AS mn FROM (
        SELECT uid, sms_opp_head, count(sms_opp_len) AS n FROM m WHERE sms_opp_head IS NOT NULL GROUP BY uid, sms_opp_head
    ) GROUP BY uid
)
SELECT s.uid,
       CAST(d.mx AS BIGINT) AS user_sms_max_num_one_day,
       CAST(d.mx_out AS BIGINT) AS user_sms_out_max_num_one_day,
       CAST(d.mx_in AS BIGINT) AS user_sms_in_max_num_one_day,
       CAST(t.mx AS BIGINT) AS user_sms_max_num_one_time,
       CAST(h.mx AS BIGINT) AS user_sms_max_num_one_hour,
       CAST(p.mx AS BIGINT) AS user_sms_max_num_one_opp_head,
       CAST(p.mn AS BIGINT) AS user_sms_min_num_one_opp_head
FROM subscribers s LEFT JOIN d USING (uid) LEFT JOIN t USING (uid) LEFT JOIN h USING (uid) LEFT JOIN p USING (uid)
