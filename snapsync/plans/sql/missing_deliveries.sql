WITH named AS (
  SELECT string_split(file_name, '_')[2] AS region, string_split(file_name, '_')[3] AS token
  FROM landing_log
  WHERE ends_with(file_name, '.xml') AND len(string_split(file_name, '_')) >= 4 AND string_split(file_name, '_')[1] = 'SZN'),
delivered AS (
  SELECT DISTINCT region, CAST(try_strptime('20' || token, '%Y%m%d') AS DATE) AS day
  FROM named WHERE regexp_full_match(token, '[0-9]{6}') AND try_strptime('20' || token, '%Y%m%d') < DATE '2024-03-29'),
owed AS (
  SELECT region, CAST(unnest(generate_series(min(day), DATE '2024-03-28', INTERVAL 1 DAY)) AS DATE) AS day
  FROM delivered GROUP BY region),
missing AS (
  SELECT region, day, day - CAST(row_number() OVER (PARTITION BY region ORDER BY day) AS INTEGER) AS island
  FROM owed ANTI JOIN delivered USING (region, day))
SELECT region, CAST(min(day) AS VARCHAR) AS first_missing, CAST(max(day) AS VARCHAR) AS last_missing,
       CAST(count(*) AS INTEGER) AS days
FROM missing GROUP BY region, island
