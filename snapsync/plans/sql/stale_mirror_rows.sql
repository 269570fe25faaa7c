-- Live payments last seen before 2024-02-01.
SELECT hash_dc, d, vd, sm, dws_job, insert_date,
       CAST(date_diff('day', CAST(substr(insert_date, 1, 10) AS DATE), DATE '2024-02-01') AS INTEGER) AS days_unseen
FROM registry_mirror
WHERE deleted_flag = 'N' AND CAST(substr(insert_date, 1, 10) AS DATE) < DATE '2024-02-01'
