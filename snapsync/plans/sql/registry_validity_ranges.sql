-- Validity ranges of the tracked values of each payment key.
WITH h AS (
  SELECT *, row_number() OVER w AS version, lag(po) OVER w AS prev_po, lag(pm) OVER w AS prev_pm,
         lag(hash) OVER w AS prev_hash
  FROM registry_delta
  WINDOW w AS (PARTITION BY hash_dc, d, vd, sm ORDER BY insert_date, date, dws_job)
),
c AS (
  SELECT *, CAST(version = 1 OR po IS DISTINCT FROM prev_po OR pm IS DISTINCT FROM prev_pm
         OR hash IS DISTINCT FROM prev_hash AS INTEGER) AS starts FROM h
),
g AS (
  SELECT *, sum(starts) OVER (PARTITION BY hash_dc, d, vd, sm ORDER BY version) AS run FROM c
),
v AS (
  SELECT hash_dc, d, vd, sm, run, arg_min(po, version) AS po, arg_min(pm, version) AS pm,
         arg_min(hash, version) AS hash, arg_min(insert_date, version) AS valid_from,
         count(*) AS rows
  FROM g GROUP BY hash_dc, d, vd, sm, run
)
SELECT hash_dc, d, vd, sm, po, pm, hash, valid_from,
       lead(valid_from) OVER (PARTITION BY hash_dc, d, vd, sm ORDER BY run) AS valid_to,
       lead(valid_from) OVER (PARTITION BY hash_dc, d, vd, sm ORDER BY run) IS NULL AS is_current,
       rows
FROM v
