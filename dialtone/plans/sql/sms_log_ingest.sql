-- Valid message rows, unchanged, with their day; invalid rows are left out.
SELECT *, CAST(sms_start_time // 1000000 AS INTEGER) AS day
FROM sms_log
WHERE regexp_full_match(uid, 'u[0-9]+')
  AND sms_in_out IN (0, 1)
  AND (sms_start_time // 10000) % 100 < 24 AND (sms_start_time // 100) % 100 < 60 AND sms_start_time % 100 < 60
  AND sms_start_time >= 0 AND sms_start_time // 1000000 <= 45
