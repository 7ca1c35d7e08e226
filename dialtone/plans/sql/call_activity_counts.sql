-- Per subscriber call counts by direction, day, type and number length, with smoothed shares.
WITH c AS (
    SELECT *, call_start_time // 1000000 AS day FROM call_log
),
u AS (
    SELECT uid,
           count(*) AS num,
           sum(CASE WHEN call_in_out = 0 THEN 1 END) AS out_num,
           sum(CASE WHEN call_in_out = 1 THEN 1 END) AS in_num,
           count(DISTINCT day) AS day_num,
           sum(CASE WHEN call_type = 1 THEN 1 END) AS type_1,
           sum(CASE WHEN call_type = 2 THEN 1 END) AS type_2,
           sum(CASE WHEN call_type IN (3, 4, 5) THEN 1 END) AS type_3,
           sum(CASE WHEN length(call_opp_head) < 2 THEN 1 ELSE 0 END) AS in_opp_head_cate_1,
           sum(CASE WHEN call_opp_len = 11 THEN 1 END) AS opp_len_11,
           sum(CASE WHEN call_opp_len = 12 THEN 1 END) AS opp_len_12,
           sum(CASE WHEN call_opp_len = 5 THEN 1 END) AS opp_len_5,
           sum(CASE WHEN call_opp_len = 8 THEN 1 END) AS opp_len_8,
           sum(CASE WHEN call_opp_len IN (11, 12, 5, 8) THEN NULL ELSE 1 END) AS opp_len_other,
           sum(CASE WHEN call_in_out = 0 AND call_opp_len = 12 THEN 1 END) AS out_opp_len_12,
           sum(CASE WHEN call_in_out = 1 AND call_opp_len = 12 THEN 1 END) AS in_opp_len_12
    FROM c GROUP BY uid
),
d AS (
    SELECT uid, max(n) AS max_num_one_day, max(n_out) AS out_max_num_one_day
    FROM (SELECT uid, day, count(*) AS n, sum(CASE WHEN call_in_out = 0 THEN 1 END) AS n_out
          FROM c GROUP BY uid, day)
    GROUP BY uid
)
SELECT s.uid,
       CAST(num AS BIGINT) AS user_call_num,
       CAST(out_num AS BIGINT) AS user_call_out_num,
       CAST(in_num AS BIGINT) AS user_call_in_num,
       CAST(day_num AS BIGINT) AS user_call_day_num,
       CAST(max_num_one_day AS BIGINT) AS user_call_max_num_one_day,
       CAST(out_max_num_one_day AS BIGINT) AS user_call_out_max_num_one_day,
       CAST(type_1 AS BIGINT) AS user_call_type_1,
       CAST(type_2 AS BIGINT) AS user_call_type_2,
       CAST(type_3 AS BIGINT) AS user_call_type_3,
       CAST(in_opp_head_cate_1 AS BIGINT) AS user_call_in_opp_head_cate_1,
       CAST(opp_len_11 AS BIGINT) AS user_call_opp_len_11,
       CAST(opp_len_12 AS BIGINT) AS user_call_opp_len_12,
       CAST(opp_len_5 AS BIGINT) AS user_call_opp_len_5,
       CAST(opp_len_8 AS BIGINT) AS user_call_opp_len_8,
       CAST(opp_len_other AS BIGINT) AS user_call_opp_len_other,
       CAST(out_opp_len_12 AS BIGINT) AS user_call_out_opp_len_12,
       CAST(in_opp_len_12 AS BIGINT) AS user_call_in_opp_len_12,
       (coalesce(out_num, 0) + 1e-3) / (coalesce(num, 0) + 1e-3) AS user_call_out_num_ratio,
       (coalesce(opp_len_12, 0) + 1e-3) / (coalesce(num, 0) + 1e-3) AS user_call_opp_len_12_ratio,
       (coalesce(out_opp_len_12, 0) + 1e-3) / (coalesce(out_num, 0) + 1e-3) AS user_call_out_opp_len_12_ratio
FROM subscribers s LEFT JOIN u USING (uid) LEFT JOIN d USING (uid)
