-- Live (document, period, kind) stored under more than one amount.
SELECT hash_dc, d, vd, count(DISTINCT sm) AS amounts, min(sm) AS min_sm, max(sm) AS max_sm,
       arg_max(sm, (insert_date, sm)) AS latest_sm
FROM registry_mirror
WHERE deleted_flag = 'N' AND d IS NOT NULL AND vd IS NOT NULL
GROUP BY hash_dc, d, vd HAVING count(DISTINCT sm) > 1
