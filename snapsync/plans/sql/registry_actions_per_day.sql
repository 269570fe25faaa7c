-- Change-log rows per load date and action, with distinct payment keys.
SELECT date, count(*) FILTER (WHERE dws_act = 'I') AS inserted,
       count(*) FILTER (WHERE dws_act = 'U') AS updated,
       count(*) FILTER (WHERE dws_act = 'D') AS deleted,
       count(*) FILTER (WHERE dws_act IS NULL) AS unchanged, count(*) AS total,
       count(DISTINCT (hash_dc, d, vd, sm)) AS keys
FROM registry_delta GROUP BY date
