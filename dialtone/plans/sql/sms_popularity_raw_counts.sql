-- Per subscriber sums of raw global message counts over distinct numbers, prefixes and lengths.
WITH num AS (SELECT sms_opp_num, count(*) AS cnt FROM sms_log WHERE sms_opp_num IS NOT NULL GROUP BY sms_opp_num),
head AS (SELECT sms_opp_head, count(*) AS cnt FROM sms_log WHERE sms_opp_head IS NOT NULL GROUP BY sms_opp_head),
len AS (SELECT sms_opp_len, count(*) AS cnt FROM sms_log WHERE sms_opp_len IS NOT NULL GROUP BY sms_opp_len),
pn AS (
    SELECT p.uid, sum(cnt) AS v_all, sum(CASE WHEN o THEN cnt END) AS v_out, sum(CASE WHEN i THEN cnt END) AS v_in
    FROM (SELECT uid, sms_opp_num, bool_or(sms_in_out = 0) AS o, bool_or(sms_in_out = 1) AS i
          FROM sms_log WHERE sms_opp_num IS NOT NULL GROUP BY uid, sms_opp_num) p
    JOIN num USING (sms_opp_num) GROUP BY p.uid
),
ph AS (
    SELECT p.uid, sum(cnt) AS v_all, sum(CASE WHEN i THEN cnt END) AS v_in
    FROM (SELECT uid, sms_opp_head, bool_or(sms_in_out = 1) AS i
          FROM sms_log WHERE sms_opp_head IS NOT NULL GROUP BY uid, sms_opp_head) p
    JOIN head USING (sms_opp_head) GROUP BY p.uid
),
pl AS (
    SELECT p.uid, sum(cnt) AS v_all
    FROM (SELECT DISTINCT uid, sms_opp_len FROM sms_log WHERE sms_opp_len IS NOT NULL) p
    JOIN len USING (sms_opp_len) GROUP BY p.uid
)
SELECT s.uid,
       CAST(pn.v_all AS BIGINT) AS user_sms_opp_num_hot_value,
       CAST(pn.v_out AS BIGINT) AS user_sms_out_opp_num_hot_value,
       CAST(pn.v_in AS BIGINT) AS user_sms_in_opp_num_hot_value,
       CAST(ph.v_all AS BIGINT) AS user_sms_opp_head_hot_value,
       CAST(ph.v_in AS BIGINT) AS user_sms_in_opp_head_hot_value,
       CAST(pl.v_all AS BIGINT) AS user_sms_opp_len_hot_value
FROM subscribers s LEFT JOIN pn USING (uid) LEFT JOIN ph USING (uid) LEFT JOIN pl USING (uid)
