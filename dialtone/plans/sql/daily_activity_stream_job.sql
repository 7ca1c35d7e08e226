-- Calls, messages and web use per subscriber and day, over all rows of the three logs.
WITH events AS (
    SELECT uid, call_start_time // 1000000 AS day, 1 AS calls, CAST(call_in_out = 0 AS INTEGER) AS out_calls,
           ((call_end_time // 1000000) * 86400 + ((call_end_time // 10000) % 100) * 3600
            + ((call_end_time // 100) % 100) * 60 + call_end_time % 100)
           - ((call_start_time // 1000000) * 86400 + ((call_start_time // 10000) % 100) * 3600
              + ((call_start_time // 100) % 100) * 60 + call_start_time % 100) AS call_seconds,
           0 AS messages, 0 AS sent_messages, 0 AS web_rows, 0 AS visit_dura, 0 AS up_flow, 0 AS down_flow
    FROM call_log
    UNION ALL
    SELECT uid, sms_start_time // 1000000, 0, 0, 0, 1, CAST(sms_in_out = 0 AS INTEGER), 0, 0, 0, 0 FROM sms_log
    UNION ALL
    SELECT uid, date, 0, 0, 0, 0, 0, 1, coalesce(visit_dura, 0), coalesce(up_flow, 0), coalesce(down_flow, 0)
    FROM web_log WHERE date IS NOT NULL
)
SELECT uid, CAST(day AS INTEGER) AS day, CAST(sum(calls) AS BIGINT) AS calls,
       CAST(sum(out_calls) AS BIGINT) AS out_calls, CAST(sum(call_seconds) AS BIGINT) AS call_seconds,
       CAST(sum(messages) AS BIGINT) AS messages, CAST(sum(sent_messages) AS BIGINT) AS sent_messages,
       CAST(sum(web_rows) AS BIGINT) AS web_rows, CAST(sum(visit_dura) AS BIGINT) AS visit_dura,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow
FROM events GROUP BY uid, day
