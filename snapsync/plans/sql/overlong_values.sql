-- Recipient staging columns holding values longer than the downstream widths.
WITH w(column_name, width) AS (VALUES ('gn', 20), ('nm_f', 100), ('nm_i', 100), ('nm_o', 100),
  ('dc', 200), ('ad', 500), ('hash', 200), ('table_name', 200), ('hash_table', 200), ('hash_dc', 200),
  ('creation_date', 20), ('date', 20), ('system_id', 20)),
v AS (
  UNPIVOT (SELECT gn, nm_f, nm_i, nm_o, dc, ad, hash, table_name, hash_table, hash_dc, creation_date,
                  date, system_id FROM receiver_staging)
  ON COLUMNS(*) INTO NAME column_name VALUE val
)
SELECT w.column_name, CAST(w.width AS INTEGER) AS width,
       count(*) FILTER (WHERE length(val) > w.width) AS overlong_rows,
       CAST(max(length(val)) AS INTEGER) AS max_length
FROM v JOIN w USING (column_name)
GROUP BY w.column_name, w.width HAVING count(*) FILTER (WHERE length(val) > w.width) > 0
