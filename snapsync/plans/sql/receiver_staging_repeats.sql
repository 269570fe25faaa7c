-- Recipient staging rows repeated exactly.
SELECT gn, nm_f, nm_i, nm_o, dc, ad, hash, table_name, hash_table, hash_dc, snapshot, creation_date,
       deleted_flag, date, system_id, count(*) AS copies
FROM receiver_staging GROUP BY ALL HAVING count(*) > 1
