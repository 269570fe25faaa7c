-- Recipient change log of load date 2024-03-01 (run job-2024-03-01 at 2024-03-01 06:00:00).
WITH s AS (SELECT * FROM receiver_staging WHERE date = '2024-03-01'),
m AS (SELECT *, TRUE AS present FROM receiver_mirror),
pairs AS (
  SELECT
    coalesce(m.nk, regexp_replace(md5('job-2024-03-01' || ':' || coalesce(s.hash, '') || ':' || s.hash_dc),
             '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5')) AS nk,
    'job-2024-03-01' AS dws_job,
    CASE WHEN m.present IS NULL THEN 'I'
         WHEN m.deleted_flag = 'Y' AND '2024-03-01 06:00:00' > m.insert_date THEN 'I'
         WHEN s.ad IS DISTINCT FROM m.ad AND (s.hash = m.hash OR (s.hash IS NULL AND m.hash IS NULL)) THEN 'U'
    END AS dws_act,
    'I' AS dws_uniact, '2024-03-01 06:00:00' AS insert_date,
    m.deleted_flag, m.default_flag,
    coalesce(s.gn, m.gn) AS gn, coalesce(s.nm_f, m.nm_f) AS nm_f, coalesce(s.nm_i, m.nm_i) AS nm_i,
    coalesce(s.nm_o, m.nm_o) AS nm_o, coalesce(s.dc, m.dc) AS dc, coalesce(s.ad, m.ad) AS ad,
    coalesce(s.hash, m.hash) AS hash, coalesce(s.table_name, m.table_name) AS table_name,
    coalesce(s.hash_table, m.hash_table) AS hash_table, coalesce(s.hash_dc, m.hash_dc) AS hash_dc,
    '2024-03-01' AS date
  FROM s LEFT JOIN m ON s.hash_dc = m.hash_dc
),
ranked AS (
  SELECT *,
    CASE WHEN hash IS NULL THEN
      row_number() OVER (PARTITION BY hash_dc ORDER BY gn ASC NULLS LAST, nm_f ASC NULLS LAST,
        nm_i ASC NULLS LAST, nm_o ASC NULLS LAST, dc ASC NULLS LAST, ad ASC NULLS LAST,
        hash ASC NULLS LAST, table_name ASC NULLS LAST, hash_table ASC NULLS LAST, nk ASC NULLS LAST,
        dws_act ASC NULLS LAST, deleted_flag ASC NULLS LAST, default_flag ASC NULLS LAST)
    ELSE
      row_number() OVER (PARTITION BY hash ORDER BY gn ASC NULLS LAST, nm_f ASC NULLS LAST,
        nm_i ASC NULLS LAST, nm_o ASC NULLS LAST, dc ASC NULLS LAST, ad ASC NULLS LAST,
        hash ASC NULLS LAST, table_name ASC NULLS LAST, hash_table ASC NULLS LAST, nk ASC NULLS LAST,
        dws_act ASC NULLS LAST, deleted_flag ASC NULLS LAST, default_flag ASC NULLS LAST)
    END AS rn,
    CASE WHEN hash IS NULL THEN count(*) OVER (PARTITION BY hash_dc)
         ELSE count(*) OVER (PARTITION BY hash) END AS group_size
  FROM pairs
)
SELECT nk, dws_job, dws_act, dws_uniact, insert_date, deleted_flag, default_flag, gn, nm_f, nm_i,
       nm_o, dc, ad, hash, table_name, hash_table, hash_dc, date
FROM ranked WHERE rn = 1
