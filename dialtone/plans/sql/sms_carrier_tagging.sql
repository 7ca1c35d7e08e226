-- Messages per subscriber and counterparty carrier (0 when the prefix is unlisted or missing).
SELECT m.uid, CAST(coalesce(c.carrier, 0) AS INTEGER) AS carrier,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(CASE WHEN m.sms_in_out = 0 THEN 1 END) AS BIGINT) AS sent,
       CAST(count(CASE WHEN m.sms_in_out = 1 THEN 1 END) AS BIGINT) AS received
FROM sms_log m
JOIN subscribers s ON s.uid = m.uid
LEFT JOIN carrier_prefixes c ON c.prefix = m.sms_opp_head
GROUP BY m.uid, coalesce(c.carrier, 0)
