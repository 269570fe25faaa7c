-- The ten documents with the most staged payment rows.
WITH c AS (SELECT hash_dc, count(*) AS rows FROM registry_staging GROUP BY hash_dc)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, hash_dc ASC) AS INTEGER) AS rank, hash_dc, rows,
       rows / (SELECT count(*) FROM registry_staging) AS share
FROM c ORDER BY rows DESC, hash_dc ASC LIMIT 10
