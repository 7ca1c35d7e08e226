-- Per subscriber total, mean, longest and median call duration in seconds, by direction.
WITH c AS (
    SELECT uid, call_in_out,
           ((call_end_time // 1000000) * 86400 + ((call_end_time // 10000) % 100) * 3600
             + ((call_end_time // 100) % 100) * 60 + call_end_time % 100)
         - ((call_start_time // 1000000) * 86400 + ((call_start_time // 10000) % 100) * 3600
             + ((call_start_time // 100) % 100) * 60 + call_start_time % 100) AS dur
    FROM call_log
),
u AS (
    SELECT uid,
           count(*) AS num,
           count(CASE WHEN call_in_out = 0 THEN 1 END) AS out_num,
           count(CASE WHEN call_in_out = 1 THEN 1 END) AS in_num,
           sum(dur) AS total_time,
           sum(CASE WHEN call_in_out = 0 THEN dur END) AS out_total_time,
           sum(CASE WHEN call_in_out = 1 THEN dur END) AS in_total_time,
           max(dur) AS max_time,
           quantile_cont(dur, 0.5) AS median_time
    FROM c GROUP BY uid
)
SELECT s.uid,
       CAST(total_time AS BIGINT) AS user_call_total_time,
       CAST(out_total_time AS BIGINT) AS user_call_out_total_time,
       CAST(in_total_time AS BIGINT) AS user_call_in_total_time,
       CAST(max_time AS BIGINT) AS user_call_max_time,
       (coalesce(total_time, 0) + 1e-3) / (coalesce(num, 0) + 1e-3) AS user_call_mean_time,
       (coalesce(out_total_time, 0) + 1e-3) / (coalesce(out_num, 0) + 1e-3) AS user_call_out_mean_time,
       (coalesce(in_total_time, 0) + 1e-3) / (coalesce(in_num, 0) + 1e-3) AS user_call_in_mean_time,
       CAST(median_time AS DOUBLE) AS user_call_median_time
FROM subscribers s LEFT JOIN u USING (uid)
