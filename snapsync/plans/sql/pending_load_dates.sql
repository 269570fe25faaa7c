-- Load dates up to 2024-03-29 that no attempt finished, with their last attempt.
WITH days AS (
  SELECT strftime(d, '%Y-%m-%d') AS load_date
  FROM generate_series((SELECT CAST(min(load_date) AS DATE) FROM load_runs), DATE '2024-03-29',
                       INTERVAL 1 DAY) t(d)
),
last AS (
  SELECT load_date, dws_job, stage, status,
         row_number() OVER (PARTITION BY load_date ORDER BY started_at DESC, dws_job DESC) AS rn
  FROM load_runs
)
SELECT days.load_date, CASE WHEN l.dws_job IS NOT NULL THEN 'failed' ELSE 'new' END AS reason,
       l.dws_job AS last_job, l.stage AS last_stage, l.status AS last_status
FROM days LEFT JOIN last l ON l.load_date = days.load_date AND l.rn = 1
WHERE days.load_date NOT IN (SELECT load_date FROM load_runs WHERE status = 'done')
