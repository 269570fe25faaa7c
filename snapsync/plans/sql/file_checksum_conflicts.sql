-- Raw-table names staged with more than one file checksum.
WITH u AS (
  SELECT table_name, hash_table, date FROM registry_staging
  UNION ALL SELECT table_name, hash_table, date FROM receiver_staging
)
SELECT table_name, count(DISTINCT hash_table) AS checksums, count(DISTINCT date) AS dates,
       count(*) AS rows
FROM u GROUP BY table_name HAVING count(DISTINCT hash_table) > 1
