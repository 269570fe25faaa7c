-- Payment staging rows repeated exactly.
SELECT vd, po, sm, pm, d, hash, hash_dc, table_name, hash_table, snapshot, creation_date,
       deleted_flag, system_id, date, count(*) AS copies
FROM registry_staging GROUP BY ALL HAVING count(*) > 1
