-- Payment state after merging the stored change rows of 2024-02-15 (run job-merge at 2024-03-01 06:00:00).
WITH c AS (
  SELECT 'job-merge' AS dws_job, CASE WHEN dws_act = 'D' THEN 'Y' ELSE 'N' END AS deleted_flag,
         '2024-03-01 06:00:00' AS insert_date, vd, po, sm, pm, d, hash, table_name, hash_table,
         hash_dc, 0 AS src
  FROM registry_delta WHERE date = '2024-02-15'
),
u AS (
  SELECT dws_job, deleted_flag, insert_date, vd, po, sm, pm, d, hash, table_name, hash_table,
         hash_dc, 1 AS src
  FROM registry_mirror
  UNION ALL SELECT * FROM c
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY hash_dc, d, vd, sm
    ORDER BY insert_date DESC NULLS LAST, src, po ASC NULLS LAST, pm ASC NULLS LAST,
             hash ASC NULLS LAST, table_name ASC NULLS LAST, hash_table ASC NULLS LAST,
             dws_job ASC NULLS LAST) AS rn
  FROM u
)
SELECT dws_job, deleted_flag, insert_date, vd, po, sm, pm, d, hash, table_name, hash_table, hash_dc
FROM r WHERE rn = 1
