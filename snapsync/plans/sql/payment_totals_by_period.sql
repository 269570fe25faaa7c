-- Live payments per (period, kind): rows, distinct documents, total and mean amount.
SELECT d, vd, count(*) AS payments, count(DISTINCT hash_dc) AS recipients, CAST(sum(CAST(sm AS DECIMAL(38,10))) AS DOUBLE) AS total_sm,
       CAST(sum(CAST(sm AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS avg_sm
FROM registry_mirror WHERE deleted_flag = 'N' GROUP BY d, vd
