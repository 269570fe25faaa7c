-- Documents staged for the first time per load date and absent from the stored state.
WITH f AS (SELECT hash_dc, min(date) AS date FROM receiver_staging GROUP BY hash_dc),
n AS (SELECT date, count(*) AS c FROM f
      WHERE hash_dc NOT IN (SELECT hash_dc FROM receiver_mirror WHERE hash_dc IS NOT NULL)
      GROUP BY date)
SELECT s.date, coalesce(n.c, 0) AS new_documents, count(DISTINCT s.hash_dc) AS staged_documents
FROM receiver_staging s LEFT JOIN n ON s.date = n.date GROUP BY s.date, n.c
