-- Changes of staged address per person.
WITH r AS (
  SELECT hash, date, table_name, ad,
         lag(ad) OVER (PARTITION BY hash ORDER BY date, table_name, ad) AS old_ad
  FROM receiver_staging WHERE hash IS NOT NULL AND hash <> '' AND ad IS NOT NULL
)
SELECT DISTINCT hash, date, table_name, old_ad, ad AS new_ad FROM r
WHERE old_ad IS NOT NULL AND old_ad <> ad
