-- People seen with several documents.
WITH s AS (SELECT hash, hash_dc, min(date) AS first FROM receiver_staging
           WHERE hash IS NOT NULL AND hash <> '' GROUP BY hash, hash_dc),
m AS (SELECT DISTINCT hash, hash_dc FROM receiver_mirror WHERE hash IS NOT NULL AND hash <> ''),
j AS (SELECT coalesce(s.hash, m.hash) AS hash, s.first, m.hash_dc AS mdc
      FROM s FULL JOIN m ON s.hash = m.hash AND s.hash_dc = m.hash_dc)
SELECT hash, count(*) AS documents, count(first) AS staged_documents, count(mdc) AS mirror_documents,
       min(first) FILTER (WHERE mdc IS NULL) AS first_new_date
FROM j GROUP BY hash HAVING count(*) > 1
