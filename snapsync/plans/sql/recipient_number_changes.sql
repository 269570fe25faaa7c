-- Documents seen with several personal-number pseudonyms.
WITH p AS (
  SELECT DISTINCT hash_dc, hash, 1 AS src FROM receiver_staging WHERE hash IS NOT NULL AND hash <> ''
  UNION
  SELECT DISTINCT hash_dc, hash, 2 AS src FROM receiver_mirror WHERE hash IS NOT NULL AND hash <> ''
),
a AS (
  SELECT hash_dc, count(DISTINCT hash) AS numbers, count(*) FILTER (WHERE src = 1) AS staged_numbers,
         count(*) FILTER (WHERE src = 2) AS mirror_numbers
  FROM p GROUP BY hash_dc HAVING count(DISTINCT hash) > 1
)
SELECT a.*, (SELECT count(DISTINCT nk) FROM receiver_mirror m WHERE m.hash_dc = a.hash_dc) AS keys
FROM a
