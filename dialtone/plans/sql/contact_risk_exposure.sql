-- How far each subscriber's counterparties are shared with other subscribers already labelled risky.
WITH contacts AS (
    SELECT uid, call_opp_num AS contact FROM call_log WHERE call_opp_num IS NOT NULL
    UNION
    SELECT uid, sms_opp_num FROM sms_log WHERE sms_opp_num IS NOT NULL
),
shared AS (
    SELECT c.uid, c.contact, count(l.uid) AS others, count(CASE WHEN l.label = 1 THEN 1 END) AS risky
    FROM contacts c LEFT JOIN contacts o ON o.contact = c.contact AND o.uid <> c.uid
    LEFT JOIN risk_labels l ON l.uid = o.uid
    GROUP BY c.uid, c.contact
)
SELECT s.uid, CAST(count(contact) AS BIGINT) AS contacts,
       CAST(count(CASE WHEN others > 0 THEN 1 END) AS BIGINT) AS labelled_contacts,
       CAST(count(CASE WHEN risky > 0 THEN 1 END) AS BIGINT) AS risky_contacts,
       avg(CASE WHEN others > 0 THEN risky / CAST(others AS DOUBLE) END) AS exposure
FROM subscribers s LEFT JOIN shared USING (uid) GROUP BY s.uid
