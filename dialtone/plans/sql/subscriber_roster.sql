-- Every subscriber once, with cohort, training label (NULL when unlabelled) and a training flag.
SELECT s.uid, s.split, CAST(l.label AS INTEGER) AS label, CAST(l.label IS NOT NULL AS INTEGER) AS is_train
FROM subscribers s LEFT JOIN risk_labels l USING (uid)
