-- Per subscriber sums of global counterparty and prefix popularity, and the busiest counterparty's active days.
WITH c AS (
    SELECT *, call_start_time // 1000000 AS day FROM call_log
),
opp AS (
    SELECT call_opp_num,
           count(*) AS cnt,
           count(CASE WHEN call_in_out = 0 THEN 1 END) AS cnt_out,
           count(CASE WHEN call_in_out = 1 THEN 1 END) AS cnt_in,
           count(DISTINCT day) AS days_all,
           count(DISTINCT CASE WHEN call_in_out = 0 THEN day END) AS days_out,
           count(DISTINCT CASE WHEN call_in_out = 1 THEN day END) AS days_in
    FROM c WHERE call_opp_num IS NOT NULL GROUP BY call_opp_num
),
opp_tot AS (
    SELECT CAST(sum(cnt) AS DOUBLE) AS t_all, CAST(sum(cnt_out) AS DOUBLE) AS t_out, CAST(sum(cnt_in) AS DOUBLE) AS t_in FROM opp
),
head AS (
    SELECT call_opp_head, count(*) AS cnt FROM c WHERE call_opp_head IS NOT NULL GROUP BY call_opp_head
),
head_tot AS (SELECT CAST(sum(cnt) AS DOUBLE) AS t FROM head),
u AS (
    SELECT c.uid,
           count(*) AS num,
           count(CASE WHEN c.call_in_out = 0 THEN 1 END) AS out_num,
           count(CASE WHEN c.call_in_out = 1 THEN 1 END) AS in_num,
           coalesce(sum(opp.cnt / opp_tot.t_all), 0) AS hot_all,
           coalesce(sum(opp.cnt_out / opp_tot.t_out), 0) AS hot_out,
           coalesce(sum(opp.cnt_in / opp_tot.t_in), 0) AS hot_in,
           coalesce(sum(head.cnt / head_tot.t), 0) AS h_all,
           coalesce(sum(CASE WHEN c.call_in_out = 0 THEN head.cnt / head_tot.t END), 0) AS h_out,
           coalesce(sum(CASE WHEN c.call_in_out = 1 THEN head.cnt / head_tot.t END), 0) AS h_in,
           max(opp.days_all) AS days_all,
           max(CASE WHEN opp.days_out > 0 THEN opp.days_out END) AS days_out,
           max(CASE WHEN opp.days_in > 0 THEN opp.days_in END) AS days_in
    FROM c
    LEFT JOIN opp ON c.call_opp_num = opp.call_opp_num
    LEFT JOIN head ON c.call_opp_head = head.call_opp_head
    CROSS JOIN opp_tot CROSS JOIN head_tot
    GROUP BY c.uid
)
SELECT s.uid,
       CASE WHEN num > 0 THEN hot_all END AS user_call_opp_num_hot_value,
       CASE WHEN num > 0 THEN hot_out END AS user_call_out_opp_num_hot_value,
       CASE WHEN num > 0 THEN hot_in END AS user_call_in_opp_num_hot_value,
       CASE WHEN num > 0 THEN h_all END AS user_call_opp_head_hot_value,
       CASE WHEN out_num > 0 THEN h_out END AS user_call_out_opp_head_hot_value,
       CASE WHEN in_num > 0 THEN h_in END AS user_call_in_opp_head_hot_value,
       CAST(days_all AS BIGINT) AS user_call_max_day_num_one_opp_num,
       CAST(days_out AS BIGINT) AS user_call_out_max_day_num_one_opp_num,
       CAST(days_in AS BIGINT) AS user_call_in_max_day_num_one_opp_num
FROM subscribers s LEFT JOIN u USING (uid)
