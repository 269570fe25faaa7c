-- Tombstoned payments brought back by the staging of 2024-03-01.
SELECT m.hash_dc, m.d, m.vd, m.sm, m.insert_date AS deleted_since, count(*) AS staged_rows
FROM registry_mirror m JOIN registry_staging s
  ON s.hash_dc = m.hash_dc AND s.d = m.d AND s.vd = m.vd AND s.sm = m.sm
WHERE s.date = '2024-03-01' AND m.deleted_flag = 'Y' AND m.insert_date < '2024-03-01 06:00:00'
GROUP BY m.hash_dc, m.d, m.vd, m.sm, m.insert_date
