-- Live payments of the stored state.
SELECT dws_job, insert_date, vd, po, sm, pm, d, hash, table_name, hash_table, hash_dc
FROM registry_mirror WHERE deleted_flag = 'N'
