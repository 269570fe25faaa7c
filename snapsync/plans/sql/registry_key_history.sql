-- Version history of each payment key with the previous tracked values.
WITH h AS (
  SELECT *, row_number() OVER w AS version, lag(po) OVER w AS prev_po, lag(pm) OVER w AS prev_pm,
         lag(hash) OVER w AS prev_hash
  FROM registry_delta
  WINDOW w AS (PARTITION BY hash_dc, d, vd, sm ORDER BY insert_date, date, dws_job)
)
SELECT hash_dc, d, vd, sm, dws_job, date, insert_date, dws_act, po, pm, hash,
       CAST(version AS INTEGER) AS version, prev_po, prev_pm, prev_hash,
       version = 1 OR po IS DISTINCT FROM prev_po OR pm IS DISTINCT FROM prev_pm
         OR hash IS DISTINCT FROM prev_hash AS changed
FROM h
