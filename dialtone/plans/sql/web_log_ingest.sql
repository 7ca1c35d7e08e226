-- Usable web and app rows, unchanged: not empty, known type, date in the window, no negative measure.
SELECT * FROM web_log
WHERE NOT (wa_name IS NULL AND visit_cnt IS NULL AND visit_dura IS NULL AND up_flow IS NULL
           AND down_flow IS NULL AND wa_type IS NULL AND date IS NULL)
  AND coalesce(wa_type IN (0, 1), TRUE)
  AND coalesce(date BETWEEN 1 AND 45, TRUE)
  AND coalesce(visit_cnt >= 0, TRUE) AND coalesce(visit_dura >= 0, TRUE)
  AND coalesce(up_flow >= 0, TRUE) AND coalesce(down_flow >= 0, TRUE)
