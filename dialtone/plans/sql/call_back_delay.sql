WITH calls AS (
  SELECT *, call_start_time // 1000000 * 86400 + call_start_time // 10000 % 100 * 3600
            + call_start_time // 100 % 100 * 60 + call_start_time % 100 AS sec
  FROM call_log
)
SELECT i.uid, i.call_opp_num, i.call_start_time, i.call_end_time, CAST(o.sec - i.sec AS BIGINT) AS delay_sec
FROM (SELECT * FROM calls WHERE call_in_out = 1) i
ASOF LEFT JOIN (SELECT DISTINCT uid, call_opp_num, sec FROM calls WHERE call_in_out = 0) o
  ON i.uid = o.uid AND i.call_opp_num = o.call_opp_num AND i.sec <= o.sec
