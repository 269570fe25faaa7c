-- Staged recipients of 2024-03-11 ranked within their identity.
WITH d AS (SELECT * FROM receiver_staging WHERE date = '2024-03-11'),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY hash ORDER BY gn NULLS LAST, nm_f NULLS LAST, nm_i NULLS LAST,
      nm_o NULLS LAST, dc NULLS LAST, ad NULLS LAST, hash NULLS LAST, table_name NULLS LAST,
      hash_table NULLS LAST, hash_dc NULLS LAST, snapshot NULLS LAST, creation_date NULLS LAST,
      deleted_flag NULLS LAST, date NULLS LAST, system_id NULLS LAST) AS rh,
    row_number() OVER (PARTITION BY hash_dc ORDER BY gn NULLS LAST, nm_f NULLS LAST, nm_i NULLS LAST,
      nm_o NULLS LAST, dc NULLS LAST, ad NULLS LAST, hash NULLS LAST, table_name NULLS LAST,
      hash_table NULLS LAST, hash_dc NULLS LAST, snapshot NULLS LAST, creation_date NULLS LAST,
      deleted_flag NULLS LAST, date NULLS LAST, system_id NULLS LAST) AS rd,
    count(*) OVER (PARTITION BY hash) AS nh, count(*) OVER (PARTITION BY hash_dc) AS nd
  FROM d
)
SELECT gn, nm_f, nm_i, nm_o, dc, ad, hash, table_name, hash_table, hash_dc, snapshot, creation_date,
       deleted_flag, date, system_id,
       CASE WHEN hash IS NOT NULL THEN 'hash' ELSE 'hash_dc' END AS identity_key,
       CAST(CASE WHEN hash IS NOT NULL THEN rh ELSE rd END AS INTEGER) AS row_rank,
       CASE WHEN hash IS NOT NULL THEN nh ELSE nd END AS group_size
FROM r
