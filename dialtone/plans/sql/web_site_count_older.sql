-- Distinct site and app names used per subscriber (NULL without web rows).
SELECT s.uid, CAST(u.n AS BIGINT) AS wa_name
FROM subscribers s LEFT JOIN (SELECT uid, count(DISTINCT wa_name) AS n FROM web_log GROUP BY uid) u USING (uid)
