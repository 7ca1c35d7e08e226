-- One-hop contact graph: per subscriber and counterparty number, calls and messages by direction, first and last day.
WITH e AS (
    SELECT uid, call_opp_num AS opp_num, 1 AS is_call, CASE WHEN call_in_out = 0 THEN 1 ELSE 0 END AS is_out_call,
           0 AS is_msg, 0 AS is_sent, CAST(call_start_time // 1000000 AS INTEGER) AS day
    FROM call_log WHERE call_opp_num IS NOT NULL
    UNION ALL
    SELECT uid, sms_opp_num, 0, 0, 1, CASE WHEN sms_in_out = 0 THEN 1 ELSE 0 END,
           CAST(sms_start_time // 1000000 AS INTEGER)
    FROM sms_log WHERE sms_opp_num IS NOT NULL
)
SELECT e.uid, opp_num, CAST(sum(is_call) AS BIGINT) AS calls, CAST(sum(is_out_call) AS BIGINT) AS out_calls,
       CAST(sum(is_msg) AS BIGINT) AS messages, CAST(sum(is_sent) AS BIGINT) AS sent_messages,
       min(day) AS first_day, max(day) AS last_day, CAST(count(DISTINCT day) AS BIGINT) AS active_days
FROM e JOIN subscribers s ON s.uid = e.uid
GROUP BY e.uid, opp_num
