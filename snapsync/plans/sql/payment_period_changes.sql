SELECT hash_dc, vd, before_sm, after_sm,
       CASE WHEN before_sm IS NULL THEN 'started' WHEN after_sm IS NULL THEN 'stopped'
            WHEN abs(after_sm - before_sm) < 0.005 THEN 'same'
            WHEN after_sm > before_sm THEN 'raised' ELSE 'lowered' END AS change
FROM (SELECT hash_dc, vd,
             CAST(sum(CAST(sm AS DECIMAL(38,10))) FILTER (d = '2024-01') AS DOUBLE) AS before_sm,
             CAST(sum(CAST(sm AS DECIMAL(38,10))) FILTER (d = '2024-02') AS DOUBLE) AS after_sm
      FROM registry_mirror
      WHERE deleted_flag = 'N' AND d IN ('2024-01', '2024-02')
      GROUP BY hash_dc, vd)
