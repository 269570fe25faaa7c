-- Per load date: attempts, failures and the finishing run.
WITH g AS (
  SELECT load_date, dws_job, started_at, finished_at,
         row_number() OVER (PARTITION BY load_date ORDER BY started_at DESC, dws_job DESC) AS rn
  FROM load_runs WHERE status = 'done'
)
SELECT r.load_date, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failed,
       bool_or(status = 'done') AS done, any_value(g.dws_job) AS good_job,
       any_value(epoch_us(g.finished_at) - epoch_us(g.started_at)) / 60000000.0 AS minutes
FROM load_runs r LEFT JOIN g ON g.load_date = r.load_date AND g.rn = 1
GROUP BY r.load_date
