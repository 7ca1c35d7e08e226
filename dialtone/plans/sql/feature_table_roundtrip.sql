-- Call counts and the outgoing share per subscriber, as written and read back.
WITH u AS (
    SELECT uid, count(*) AS num,
           sum(CASE WHEN call_in_out = 0 THEN 1 END) AS out_num,
           sum(CASE WHEN call_in_out = 1 THEN 1 END) AS in_num
    FROM call_log GROUP BY uid
)
SELECT s.uid, CAST(num AS BIGINT) AS user_call_num, CAST(out_num AS BIGINT) AS user_call_out_num,
       CAST(in_num AS BIGINT) AS user_call_in_num,
       (coalesce(out_num, 0) + 1e-3) / (coalesce(num, 0) + 1e-3) AS user_call_out_num_ratio
FROM subscribers s LEFT JOIN u USING (uid)
