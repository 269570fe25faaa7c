-- Surrogate keys held by more than one stored recipient row.
SELECT nk, count(*) AS rows, count(DISTINCT hash) AS hashes, count(DISTINCT hash_dc) AS documents,
       count(*) FILTER (WHERE deleted_flag = 'N') AS live
FROM receiver_mirror GROUP BY nk HAVING count(*) > 1
