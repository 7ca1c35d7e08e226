-- Per subscriber distinct counterparties and prefixes, and calls with the most frequent counterparty.
WITH u AS (
    SELECT uid,
           count(*) AS num,
           sum(CASE WHEN call_in_out = 0 THEN 1 END) AS out_num,
           sum(CASE WHEN call_in_out = 1 THEN 1 END) AS in_num,
           count(DISTINCT call_opp_num) AS opp_all,
           count(DISTINCT CASE WHEN call_in_out = 0 THEN call_opp_num END) AS opp_out,
           count(DISTINCT CASE WHEN call_in_out = 1 THEN call_opp_num END) AS opp_in,
           count(DISTINCT call_opp_head) AS head_all,
           count(DISTINCT CASE WHEN call_in_out = 0 THEN call_opp_head END) AS head_out,
           count(DISTINCT CASE WHEN call_in_out = 1 THEN call_opp_head END) AS head_in
    FROM call_log GROUP BY uid
),
p AS (
    SELECT uid, max(n) AS max_n, max(n_out) AS max_out, max(n_in) AS max_in
    FROM (SELECT uid, call_opp_num, count(*) AS n,
                 sum(CASE WHEN call_in_out = 0 THEN 1 END) AS n_out,
                 sum(CASE WHEN call_in_out = 1 THEN 1 END) AS n_in
          FROM call_log WHERE call_opp_num IS NOT NULL GROUP BY uid, call_opp_num)
    GROUP BY uid
)
SELECT s.uid,
       CAST(max_n AS BIGINT) AS user_call_max_num_one_opp_num,
       CAST(max_out AS BIGINT) AS user_call_out_max_num_one_opp_num,
       CAST(max_in AS BIGINT) AS user_call_in_max_num_one_opp_num,
       CAST(CASE WHEN num IS NOT NULL THEN opp_all END AS BIGINT) AS user_call_different_opp_num,
       CAST(CASE WHEN out_num IS NOT NULL THEN opp_out END AS BIGINT) AS user_call_out_different_opp_num,
       CAST(CASE WHEN in_num IS NOT NULL THEN opp_in END AS BIGINT) AS user_call_in_different_opp_num,
       CAST(CASE WHEN num IS NOT NULL THEN head_all END AS BIGINT) AS user_call_opp_num_cate_num,
       CAST(CASE WHEN out_num IS NOT NULL THEN head_out END AS BIGINT) AS user_call_out_opp_num_cate_num,
       CAST(CASE WHEN in_num IS NOT NULL THEN head_in END AS BIGINT) AS user_call_in_opp_num_cate_num,
       (coalesce(max_n, 0) + 1e-3) / (coalesce(num, 0) + 1e-3) AS user_call_max_num_one_opp_num_ratio,
       (coalesce(CASE WHEN out_num IS NOT NULL THEN opp_out END, 0) + 1e-3)
         / (coalesce(CASE WHEN num IS NOT NULL THEN opp_all END, 0) + 1e-3) AS user_call_out_different_opp_num_ratio
FROM subscribers s LEFT JOIN u USING (uid) LEFT JOIN p USING (uid)
