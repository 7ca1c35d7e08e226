-- The older recipe's call ratios a/(b+0.1): outgoing against incoming calls, days, minutes and counterparties.
WITH c AS (
    SELECT uid, call_in_out, call_opp_num, call_start_time // 1000000 AS day,
           (((call_end_time // 1000000) * 86400 + ((call_end_time // 10000) % 100) * 3600
             + ((call_end_time // 100) % 100) * 60 + call_end_time % 100)
          - ((call_start_time // 1000000) * 86400 + ((call_start_time // 10000) % 100) * 3600
             + ((call_start_time // 100) % 100) * 60 + call_start_time % 100)) / 60.0 AS minutes
    FROM call_log
),
u AS (
    SELECT uid, count(*) AS num,
           count(CASE WHEN call_in_out = 0 THEN 1 END) AS out_num,
           count(CASE WHEN call_in_out = 1 THEN 1 END) AS in_num,
           count(DISTINCT CASE WHEN call_in_out = 0 THEN day END) AS out_days,
           count(DISTINCT CASE WHEN call_in_out = 1 THEN day END) AS in_days,
           coalesce(sum(CASE WHEN call_in_out = 0 THEN minutes END), 0) AS out_min,
           coalesce(sum(CASE WHEN call_in_out = 1 THEN minutes END), 0) AS in_min,
           coalesce(sum(minutes), 0) AS total_min,
           count(DISTINCT CASE WHEN call_in_out = 0 THEN call_opp_num END) AS out_ppl,
           count(DISTINCT CASE WHEN call_in_out = 1 THEN call_opp_num END) AS in_ppl,
           count(DISTINCT call_opp_num) AS ppl
    FROM c GROUP BY uid
)
SELECT s.uid,
       coalesce(out_num, 0) / (coalesce(num, 0) + 0.1) AS user_call_out_num_ratio,
       coalesce(out_num, 0) / (coalesce(in_num, 0) + 0.1) AS user_call_out_in_ratio,
       coalesce(out_days, 0) / (coalesce(in_days, 0) + 0.1) AS user_call_out_in_day_num_ratio,
       CAST(coalesce(out_min, 0) / (coalesce(in_min, 0) + 0.1) AS DOUBLE) AS user_call_out_in_total_time_ratio,
       coalesce(out_ppl, 0) / (coalesce(in_ppl, 0) + 0.1) AS user_call_out_in_different_people_num_ratio,
       coalesce(in_ppl, 0) / (coalesce(ppl, 0) + 0.1) AS user_call_in_different_people_num_ratio,
       CAST(coalesce(total_min, 0) / (coalesce(num, 0) + 0.1) AS DOUBLE) AS user_call_mean_time
FROM subscribers s LEFT JOIN u USING (uid)
