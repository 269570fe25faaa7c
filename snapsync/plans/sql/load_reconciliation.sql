-- Per load date: payment and recipient staging rows and files.
WITH a AS (
  SELECT date, count(*) AS registry_rows, count(DISTINCT (table_name, hash_table)) AS registry_files,
         count(DISTINCT hash_dc) AS documents
  FROM registry_staging GROUP BY date
),
b AS (
  SELECT date, count(*) AS receiver_rows, count(DISTINCT (table_name, hash_table)) AS receiver_files
  FROM receiver_staging GROUP BY date
)
SELECT coalesce(a.date, b.date) AS date, coalesce(registry_rows, 0) AS registry_rows,
       coalesce(receiver_rows, 0) AS receiver_rows, coalesce(registry_files, 0) AS registry_files,
       coalesce(receiver_files, 0) AS receiver_files, coalesce(documents, 0) AS documents,
       coalesce(registry_rows, 0) = coalesce(receiver_rows, 0) AS balanced
FROM a FULL JOIN b ON a.date = b.date
