-- The older recipe's 28 call features: minutes, raw-count popularity and a/(b + 0.1) ratios.
WITH num AS (SELECT call_opp_num, count(*) AS cnt FROM call_log WHERE call_opp_num IS NOT NULL GROUP BY 1),
head AS (SELECT call_opp_head, count(*) AS cnt FROM call_log WHERE call_opp_head IS NOT NULL GROUP BY 1),
pn AS (
    SELECT uid, sum(cnt) AS hot, sum(CASE WHEN o THEN cnt END) AS hot_out, sum(CASE WHEN i THEN cnt END) AS hot_in
    FROM (SELECT uid, call_opp_num, bool_or(call_in_out = 0) AS o, bool_or(call_in_out = 1) AS i
          FROM call_log GROUP BY uid, call_opp_num) JOIN num USING (call_opp_num) GROUP BY uid
),
ph AS (
    SELECT uid, sum(cnt) AS hot, sum(CASE WHEN o THEN cnt END) AS hot_out, sum(CASE WHEN i THEN cnt END) AS hot_in
    FROM (SELECT uid, call_opp_head, bool_or(call_in_out = 0) AS o, bool_or(call_in_out = 1) AS i
          FROM call_log GROUP BY uid, call_opp_head) JOIN head USING (call_opp_head) GROUP BY uid
),
e AS (
    SELECT *, call_in_out = 0 AS o, call_in_out = 1 AS i, call_start_time // 1000000 AS day,
           (((call_end_time // 1000000) * 86400 + ((call_end_time // 10000) % 100) * 3600
             + ((call_end_time // 100) % 100) * 60 + call_end_time % 100)
            - ((call_start_time // 1000000) * 86400 + ((call_start_time // 10000) % 100) * 3600
               + ((call_start_time // 100) % 100) * 60 + call_start_time % 100)) / 60.0 AS minutes
    FROM call_log
),
u AS (
    SELECT uid, count(*) AS num, nullif(count(CASE WHEN o THEN 1 END), 0) AS out_num,
           nullif(count(CASE WHEN i THEN 1 END), 0) AS in_num,
           count(DISTINCT call_opp_num) AS dp, count(DISTINCT CASE WHEN o THEN call_opp_num END) AS dp_out,
           count(DISTINCT CASE WHEN i THEN call_opp_num END) AS dp_in,
           count(DISTINCT call_opp_head) AS heads, count(DISTINCT CASE WHEN o THEN call_opp_head END) AS heads_out,
           count(DISTINCT day) AS days, nullif(count(DISTINCT CASE WHEN o THEN day END), 0) AS days_out,
           nullif(count(DISTINCT CASE WHEN i THEN day END), 0) AS days_in,
           sum(CASE WHEN o THEN minutes END) AS time_out, sum(CASE WHEN i THEN minutes END) AS time_in,
           nullif(count(CASE WHEN call_type = 1 THEN 1 END), 0) AS type_1,
           nullif(count(CASE WHEN call_type IN (2, 4, 5) THEN 1 END), 0) AS type_other,
           nullif(count(CASE WHEN call_opp_len = 11 THEN 1 END), 0) AS len_11,
           nullif(count(CASE WHEN call_opp_len = 12 THEN 1 END), 0) AS len_12,
           nullif(count(CASE WHEN call_opp_len = 5 THEN 1 END), 0) AS len_5,
           nullif(count(CASE WHEN coalesce(call_opp_len, 0) NOT IN (11, 12, 5) THEN 1 END), 0) AS len_other
    FROM e GROUP BY uid
)
SELECT s.uid,
       CAST(pn.hot AS BIGINT) AS user_call_opp_num_hot_value,
       CAST(pn.hot_out AS BIGINT) AS user_call_out_opp_num_hot_value,
       CAST(pn.hot_in AS BIGINT) AS user_call_in_opp_num_hot_value,
       coalesce(pn.hot_in, 0) / (coalesce(pn.hot, 0) + CAST(0.1 AS DOUBLE)) AS user_call_in_opp_num_hot_value_ratio,
       dp AS user_call_different_people_num,
       CASE WHEN out_num > 0 THEN dp_out END AS user_call_out_different_people_num,
       CASE WHEN in_num > 0 THEN dp_in END AS user_call_in_different_people_num,
       coalesce(dp_in, 0) / (coalesce(dp, 0) + CAST(0.1 AS DOUBLE)) AS user_call_in_different_people_num_ratio,
       num AS user_call_num, out_num AS user_call_out_num,
       CAST(ph.hot AS BIGINT) AS user_call_opp_head_hot_value,
       CAST(ph.hot_out AS BIGINT) AS user_call_out_opp_head_hot_value,
       CAST(ph.hot_in AS BIGINT) AS user_call_in_opp_head_hot_value,
       heads AS user_call_opp_head_cate_num,
       CASE WHEN out_num > 0 THEN heads_out END AS user_call_out_opp_head_cate_num,
       days AS user_call_day_num, days_out AS user_call_out_day_num, days_in AS user_call_in_day_num,
       time_out AS user_call_out_total_time, time_in AS user_call_in_total_time,
       coalesce(time_out, 0) + coalesce(time_in, 0) AS user_call_total_time,
       type_1 AS user_call_type_1, type_other AS user_call_type_other,
       len_11 AS user_call_opp_len_11, len_12 AS user_call_opp_len_12, len_5 AS user_call_opp_len_5,
       len_other AS user_call_opp_len_other,
       (coalesce(time_out, 0) + coalesce(time_in, 0)) / (coalesce(num, 0) + CAST(0.1 AS DOUBLE)) AS user_call_mean_time
FROM subscribers s LEFT JOIN u USING (uid) LEFT JOIN pn USING (uid) LEFT JOIN ph USING (uid)
