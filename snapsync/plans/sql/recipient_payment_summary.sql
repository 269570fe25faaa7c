-- Live payments per document.
SELECT hash_dc, count(*) AS payments, count(DISTINCT d) AS periods, count(DISTINCT vd) AS kinds,
       CAST(sum(CAST(sm AS DECIMAL(38,10))) AS DOUBLE) AS total_sm, max(insert_date) AS last_seen
FROM registry_mirror WHERE deleted_flag = 'N' GROUP BY hash_dc
