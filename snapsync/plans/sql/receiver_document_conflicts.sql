-- Stored documents shared by different personal-number pseudonyms.
SELECT hash_dc, count(DISTINCT hash) AS hashes, count(DISTINCT nk) AS keys, count(*) AS rows
FROM receiver_mirror GROUP BY hash_dc HAVING count(DISTINCT hash) > 1
