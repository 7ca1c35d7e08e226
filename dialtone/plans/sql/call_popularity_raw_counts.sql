-- Per subscriber sum of raw global call counts over distinct counterparties and prefixes, by direction.
WITH opp AS (
    SELECT call_opp_num, count(*) AS cnt FROM call_log WHERE call_opp_num IS NOT NULL GROUP BY call_opp_num
),
head AS (
    SELECT call_opp_head, count(*) AS cnt FROM call_log WHERE call_opp_head IS NOT NULL GROUP BY call_opp_head
),
po AS (
    SELECT p.uid, sum(o.cnt) AS v_all, sum(CASE WHEN p.has_out THEN o.cnt END) AS v_out,
           sum(CASE WHEN p.has_in THEN o.cnt END) AS v_in
    FROM (SELECT uid, call_opp_num, bool_or(call_in_out = 0) AS has_out, bool_or(call_in_out = 1) AS has_in
          FROM call_log WHERE call_opp_num IS NOT NULL GROUP BY uid, call_opp_num) p
    JOIN opp o USING (call_opp_num) GROUP BY p.uid
),
ph AS (
    SELECT p.uid, sum(h.cnt) AS v_all, sum(CASE WHEN p.has_out THEN h.cnt END) AS v_out,
           sum(CASE WHEN p.has_in THEN h.cnt END) AS v_in
    FROM (SELECT uid, call_opp_head, bool_or(call_in_out = 0) AS has_out, bool_or(call_in_out = 1) AS has_in
          FROM call_log WHERE call_opp_head IS NOT NULL GROUP BY uid, call_opp_head) p
    JOIN head h USING (call_opp_head) GROUP BY p.uid
)
SELECT s.uid,
       CAST(po.v_all AS BIGINT) AS user_call_opp_num_hot_value,
       CAST(po.v_out AS BIGINT) AS user_call_out_opp_num_hot_value,
       CAST(po.v_in AS BIGINT) AS user_call_in_opp_num_hot_value,
       CAST(ph.v_all AS BIGINT) AS user_call_opp_head_hot_value,
       CAST(ph.v_out AS BIGINT) AS user_call_out_opp_head_hot_value,
       CAST(ph.v_in AS BIGINT) AS user_call_in_opp_head_hot_value
FROM subscribers s LEFT JOIN po USING (uid) LEFT JOIN ph USING (uid)
