-- Payment change log of load date 2024-03-01 (run job-2024-03-01 at 2024-03-01 06:00:00).
WITH s AS (SELECT * FROM registry_staging WHERE date = '2024-03-01'),
m AS (SELECT *, TRUE AS present FROM registry_mirror),
cmp AS (
  SELECT 'job-2024-03-01' AS dws_job,
    CASE WHEN m.present IS NULL THEN 'I'
         WHEN m.deleted_flag = 'Y' AND '2024-03-01 06:00:00' > m.insert_date THEN 'I'
         WHEN m.deleted_flag = 'N' AND (s.po IS DISTINCT FROM m.po OR s.pm IS DISTINCT FROM m.pm
                                        OR s.hash IS DISTINCT FROM m.hash) THEN 'U'
    END AS dws_act,
    '2024-03-01 06:00:00' AS insert_date,
    coalesce(s.vd, m.vd) AS vd, coalesce(s.po, m.po) AS po, coalesce(s.sm, m.sm) AS sm,
    coalesce(s.pm, m.pm) AS pm, coalesce(s.d, m.d) AS d, coalesce(s.hash, m.hash) AS hash,
    coalesce(s.table_name, m.table_name) AS table_name,
    coalesce(s.hash_table, m.hash_table) AS hash_table, coalesce(s.hash_dc, m.hash_dc) AS hash_dc,
    '2024-03-01' AS date
  FROM s LEFT JOIN m ON s.hash_dc = m.hash_dc AND s.d = m.d AND s.vd = m.vd AND s.sm = m.sm
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hash_dc, d, vd, sm
    ORDER BY po ASC NULLS LAST, pm ASC NULLS LAST, hash ASC NULLS LAST, table_name ASC NULLS LAST,
             hash_table ASC NULLS LAST, dws_act ASC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY hash_dc, d, vd, sm) AS n
  FROM cmp
)
SELECT dws_job, dws_act, insert_date, vd, po, sm, pm, d, hash, table_name, hash_table, hash_dc, date
FROM ranked WHERE rn = 1
