-- Documents of live payments without any stored recipient row.
SELECT hash_dc, count(*) AS payments, CAST(sum(CAST(sm AS DECIMAL(38,10))) AS DOUBLE) AS total_sm, max(insert_date) AS last_seen
FROM registry_mirror r
WHERE deleted_flag = 'N' AND NOT EXISTS (SELECT 1 FROM receiver_mirror m WHERE m.hash_dc = r.hash_dc)
GROUP BY hash_dc
