-- Per load date and staged file: rows in each staging table.
WITH a AS (
  SELECT date, table_name, hash_table, min(creation_date) AS c, count(*) AS n
  FROM registry_staging GROUP BY ALL
),
b AS (
  SELECT date, table_name, hash_table, min(creation_date) AS c, count(*) AS n
  FROM receiver_staging GROUP BY ALL
)
SELECT coalesce(a.date, b.date) AS date, coalesce(a.table_name, b.table_name) AS table_name,
       coalesce(a.hash_table, b.hash_table) AS hash_table, coalesce(a.c, b.c) AS creation_date,
       coalesce(a.n, 0) AS registry_rows, coalesce(b.n, 0) AS receiver_rows
FROM a FULL JOIN b ON a.date = b.date AND a.table_name = b.table_name AND a.hash_table = b.hash_table
