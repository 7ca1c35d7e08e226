-- Per subscriber SMS counterparty diversity, persistence and global popularity of numbers, prefixes and lengths.
WITH m AS (SELECT *, sms_start_time // 1000000 AS day FROM sms_log),
num_share AS (
    SELECT sms_opp_num, count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
    FROM m WHERE sms_opp_num IS NOT NULL GROUP BY sms_opp_num
),
head_share AS (
    SELECT sms_opp_head, count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
    FROM m WHERE sms_opp_head IS NOT NULL GROUP BY sms_opp_head
),
len_share AS (
    SELECT sms_opp_len, count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
    FROM m WHERE sms_opp_len IS NOT NULL GROUP BY sms_opp_len
),
pn AS (
    SELECT uid, sms_opp_num, bool_or(sms_in_out = 0) AS o, bool_or(sms_in_out = 1) AS i,
           count(sms_opp_len) AS n_len, count(DISTINCT day) AS days
    FROM m WHERE sms_opp_num IS NOT NULL GROUP BY uid, sms_opp_num
),
num_feats AS (
    SELECT pn.uid, sum(share) AS hot_all, sum(CASE WHEN o THEN share END) AS hot_out,
           sum(CASE WHEN i THEN share END) AS hot_in,
           max(n_len) AS max_num_one, max(days) AS max_days,
           count(*) AS ppl, count(CASE WHEN o THEN 1 END) AS ppl_out, count(CASE WHEN i THEN 1 END) AS ppl_in
    FROM pn JOIN num_share USING (sms_opp_num) GROUP BY pn.uid
),
ph AS (
    SELECT uid, sms_opp_head, bool_or(sms_in_out = 0) AS o, bool_or(sms_in_out = 1) AS i
    FROM m WHERE sms_opp_head IS NOT NULL GROUP BY uid, sms_opp_head
),
head_feats AS (
    SELECT ph.uid, sum(share) AS h_all, sum(CASE WHEN o THEN share END) AS h_out, sum(CASE WHEN i THEN share END) AS h_in
    FROM ph JOIN head_share USING (sms_opp_head) GROUP BY ph.uid
),
len_feats AS (
    SELECT m.uid, sum(share) AS l_all FROM m JOIN len_share USING (sms_opp_len) GROUP BY m.uid
),
cnt AS (SELECT uid, count(*) AS msgs FROM m GROUP BY uid)
SELECT s.uid,
       hot_all AS user_sms_opp_num_hot_value,
       hot_out AS user_sms_out_opp_num_hot_value,
       hot_in AS user_sms_in_opp_num_hot_value,
       h_all AS user_sms_opp_head_hot_value,
       h_out AS user_sms_out_opp_head_hot_value,
       h_in AS user_sms_in_opp_head_hot_value,
       l_all AS user_sms_opp_len_hot_value,
       CAST(max_num_one AS BIGINT) AS user_sms_max_num_one_opp_num,
       CAST(max_days AS BIGINT) AS user_sms_max_day_num_one_opp_num,
       CAST(ppl AS BIGINT) AS user_sms_different_people_num,
       CAST(nullif(ppl_out, 0) AS BIGINT) AS user_sms_out_different_people_num,
       CAST(nullif(ppl_in, 0) AS BIGINT) AS user_sms_in_different_people_num,
       (coalesce(ppl, 0) + 1e-3) / (coalesce(msgs, 0) + 1e-3) AS user_sms_different_people_num_ratio,
       (coalesce(nullif(ppl_out, 0), 0) + 1e-3) / (coalesce(nullif(ppl_in, 0), 0) + 1e-3) AS user_sms_out_in_different_people_num_ratio
FROM subscribers s LEFT JOIN num_feats USING (uid) LEFT JOIN head_feats USING (uid)
     LEFT JOIN len_feats USING (uid) LEFT JOIN cnt USING (uid)
