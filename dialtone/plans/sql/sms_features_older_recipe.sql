-- The older recipe's 21 SMS features: raw-count popularity and a/(b + 0.1) ratios.
WITH num AS (SELECT sms_opp_num, count(*) AS cnt FROM sms_log WHERE sms_opp_num IS NOT NULL GROUP BY 1),
head AS (SELECT sms_opp_head, count(*) AS cnt FROM sms_log WHERE sms_opp_head IS NOT NULL GROUP BY 1),
len AS (SELECT sms_opp_len, count(*) AS cnt FROM sms_log WHERE sms_opp_len IS NOT NULL GROUP BY 1),
pn AS (
    SELECT uid, sum(cnt) AS hot, sum(CASE WHEN o THEN cnt END) AS hot_out, sum(CASE WHEN i THEN cnt END) AS hot_in
    FROM (SELECT uid, sms_opp_num, bool_or(sms_in_out = 0) AS o, bool_or(sms_in_out = 1) AS i
          FROM sms_log GROUP BY uid, sms_opp_num) JOIN num USING (sms_opp_num) GROUP BY uid
),
ph AS (
    SELECT uid, sum(cnt) AS hot, sum(CASE WHEN i THEN cnt END) AS hot_in
    FROM (SELECT uid, sms_opp_head, bool_or(sms_in_out = 1) AS i FROM sms_log GROUP BY uid, sms_opp_head)
    JOIN head USING (sms_opp_head) GROUP BY uid
),
pl AS (
    SELECT uid, sum(cnt) AS hot FROM (SELECT DISTINCT uid, sms_opp_len FROM sms_log) JOIN len USING (sms_opp_len)
    GROUP BY uid
),
u AS (
    SELECT uid, nullif(count(CASE WHEN sms_in_out = 0 THEN 1 END), 0) AS out_num,
           nullif(count(CASE WHEN sms_in_out = 1 THEN 1 END), 0) AS in_num,
           count(DISTINCT sms_opp_num) AS dp,
           count(DISTINCT CASE WHEN sms_in_out = 0 THEN sms_opp_num END) AS dp_out,
           count(DISTINCT CASE WHEN sms_in_out = 1 THEN sms_opp_num END) AS dp_in,
           count(DISTINCT sms_opp_head) AS heads,
           nullif(count(CASE WHEN sms_opp_head = 0 THEN 1 END), 0) AS head_0,
           nullif(count(CASE WHEN sms_opp_len = 11 THEN 1 END), 0) AS len_11,
           nullif(count(CASE WHEN sms_opp_len = 13 THEN 1 END), 0) AS len_13,
           nullif(count(CASE WHEN sms_opp_len = 9 THEN 1 END), 0) AS len_9,
           nullif(count(CASE WHEN coalesce(sms_opp_len, 0) NOT IN (11, 13, 9) THEN 1 END), 0) AS len_other
    FROM sms_log GROUP BY uid
)
SELECT s.uid, out_num AS user_sms_out_num, in_num AS user_sms_in_num,
       coalesce(out_num, 0) / (coalesce(in_num, 0) + CAST(0.1 AS DOUBLE)) AS user_sms_out_in_num_ratio,
       coalesce(out_num, 0) + coalesce(in_num, 0) AS user_sms_num,
       coalesce(in_num, 0) / (coalesce(out_num, 0) + coalesce(in_num, 0) + CAST(0.1 AS DOUBLE)) AS user_sms_in_num_ratio,
       CAST(pn.hot AS BIGINT) AS user_sms_opp_num_hot_value,
       CAST(pn.hot_out AS BIGINT) AS user_sms_out_opp_num_hot_value,
       CAST(pn.hot_in AS BIGINT) AS user_sms_in_opp_num_hot_value,
       dp AS user_sms_different_people_num,
       CASE WHEN out_num > 0 THEN dp_out END AS user_sms_out_different_people_num,
       CASE WHEN in_num > 0 THEN dp_in END AS user_sms_in_different_people_num,
       coalesce(dp_out, 0) / (coalesce(dp_in, 0) + CAST(0.1 AS DOUBLE)) AS user_sms_out_in_different_people_num_ratio,
       CAST(ph.hot AS BIGINT) AS user_sms_opp_head_hot_value, CAST(ph.hot_in AS BIGINT) AS user_sms_in_opp_head_hot_value,
       heads AS user_sms_opp_head_cate_num, head_0 AS user_sms_opp_head_0_num,
       CAST(pl.hot AS BIGINT) AS user_sms_opp_len_hot_value,
       len_11 AS user_sms_opp_len_11, len_13 AS user_sms_opp_len_13, len_9 AS user_sms_opp_len_9,
       len_other AS user_sms_opp_len_other
FROM subscribers s LEFT JOIN u USING (uid) LEFT JOIN pn USING (uid) LEFT JOIN ph USING (uid) LEFT JOIN pl USING (uid)
