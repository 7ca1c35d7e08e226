-- Labels that are 0 or 1, name a known subscriber and appear once per uid.
SELECT uid, CAST(label AS INTEGER) AS label FROM risk_labels
WHERE label IN (0, 1)
  AND uid IN (SELECT uid FROM subscribers)
  AND uid IN (SELECT uid FROM risk_labels GROUP BY uid HAVING count(*) = 1)
