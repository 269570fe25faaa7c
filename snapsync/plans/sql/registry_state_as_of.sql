-- Payment state as of load date 2024-02-15, rebuilt from the change log.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY hash_dc, d, vd, sm
                               ORDER BY insert_date DESC, date DESC, dws_job DESC) AS rn
  FROM registry_delta WHERE date <= '2024-02-15'
)
SELECT dws_job, CASE WHEN dws_act = 'D' THEN 'Y' ELSE 'N' END AS deleted_flag, insert_date, vd, po,
       sm, pm, d, hash, table_name, hash_table, hash_dc
FROM r WHERE rn = 1
