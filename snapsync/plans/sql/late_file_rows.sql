-- Staged files loaded more than one day after their file date.
SELECT date, table_name, hash_table, min(creation_date) AS creation_date, count(*) AS rows,
       CAST(max(date_diff('day', CAST(creation_date AS DATE), CAST(date AS DATE))) AS INTEGER) AS lag_days
FROM registry_staging
WHERE date_diff('day', CAST(creation_date AS DATE), CAST(date AS DATE)) > 1
GROUP BY date, table_name, hash_table
