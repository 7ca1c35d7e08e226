-- Per subscriber message counts by direction, active hours and days, prefix and length counts, smoothed ratios.
WITH m AS (
    SELECT *, sms_start_time // 1000000 AS day, (sms_start_time // 10000) % 100 AS hour FROM sms_log
),
u AS (
    SELECT uid,
           sum(CASE WHEN sms_in_out = 0 THEN 1 END) AS out_num,
           sum(CASE WHEN sms_in_out = 1 THEN 1 END) AS in_num,
           count(DISTINCT hour) AS hour_num,
           count(DISTINCT day) AS day_num,
           count(DISTINCT CASE WHEN sms_in_out = 1 THEN day END) AS in_day_cnt,
           bool_or(sms_in_out = 1) AS has_in,
           count(DISTINCT sms_opp_head) AS opp_head_cate_num,
           sum(CASE WHEN sms_opp_head = 0 THEN 1 END) AS opp_head_0_num,
           sum(CASE WHEN sms_opp_len = 11 THEN 1 END) AS opp_len_11,
           sum(CASE WHEN sms_opp_len = 13 THEN 1 END) AS opp_len_13,
           sum(CASE WHEN sms_opp_len = 9 THEN 1 END) AS opp_len_9,
           sum(CASE WHEN sms_opp_len IN (11, 13, 9) THEN NULL ELSE 1 END) AS opp_len_other
    FROM m GROUP BY uid
)
SELECT s.uid,
       CAST(out_num AS BIGINT) AS user_sms_out_num,
       CAST(in_num AS BIGINT) AS user_sms_in_num,
       CAST(coalesce(out_num, 0) + coalesce(in_num, 0) AS BIGINT) AS user_sms_num,
       CAST(hour_num AS BIGINT) AS user_sms_hour_num,
       CAST(day_num AS BIGINT) AS user_sms_day_num,
       CAST(CASE WHEN has_in THEN in_day_cnt END AS BIGINT) AS user_sms_in_day_num,
       CAST(opp_head_cate_num AS BIGINT) AS user_sms_opp_head_cate_num,
       CAST(opp_head_0_num AS BIGINT) AS user_sms_opp_head_0_num,
       CAST(opp_len_11 AS BIGINT) AS user_sms_opp_len_11,
       CAST(opp_len_13 AS BIGINT) AS user_sms_opp_len_13,
       CAST(opp_len_9 AS BIGINT) AS user_sms_opp_len_9,
       CAST(opp_len_other AS BIGINT) AS user_sms_opp_len_other,
       (coalesce(out_num, 0) + 1e-3) / (coalesce(in_num, 0) + 1e-3) AS user_sms_out_in_num_ratio,
       (coalesce(out_num, 0) + 1e-3) / (coalesce(out_num, 0) + coalesce(in_num, 0) + 1e-3) AS user_sms_out_ratio,
       (coalesce(in_num, 0) + 1e-3) / (coalesce(out_num, 0) + coalesce(in_num, 0) + 1e-3) AS user_sms_in_ratio,
       (coalesce(CASE WHEN has_in THEN in_day_cnt END, 0) + 1e-3) / (coalesce(day_num, 0) + 1e-3) AS user_sms_in_day_num_ratio
FROM subscribers s LEFT JOIN u USING (uid)
