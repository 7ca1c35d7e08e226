-- Valid call rows, unchanged, with their start day; invalid rows are left out.
SELECT *, CAST(call_start_time // 1000000 AS INTEGER) AS start_day
FROM call_log
WHERE regexp_full_match(uid, 'u[0-9]+')
  AND call_in_out IN (0, 1)
  AND (call_start_time // 10000) % 100 < 24 AND (call_start_time // 100) % 100 < 60 AND call_start_time % 100 < 60
  AND call_start_time >= 0 AND call_start_time // 1000000 <= 45
  AND (call_end_time // 10000) % 100 < 24 AND (call_end_time // 100) % 100 < 60 AND call_end_time % 100 < 60
  AND call_end_time >= 0 AND call_end_time // 1000000 <= 46
