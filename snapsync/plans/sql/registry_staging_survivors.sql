-- One row per payment key of load date 2024-03-11 with its group size.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY hash_dc, d, vd, sm
    ORDER BY vd NULLS LAST, po NULLS LAST, sm NULLS LAST, pm NULLS LAST, d NULLS LAST,
             hash NULLS LAST, table_name NULLS LAST, hash_table NULLS LAST, hash_dc NULLS LAST,
             snapshot NULLS LAST, creation_date NULLS LAST, deleted_flag NULLS LAST,
             system_id NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY hash_dc, d, vd, sm) AS group_size
  FROM registry_staging WHERE date = '2024-03-11'
)
SELECT vd, po, sm, pm, d, hash, hash_dc, table_name, hash_table, snapshot, creation_date,
       deleted_flag, system_id, date, group_size
FROM r WHERE rn = 1
