-- Regional keys without a weekly temperature group.
WITH m AS (WITH obs AS (SELECT *, CASE WHEN regexp_full_match(date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN date_obs ELSE date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time FROM weather_obs)
SELECT region_name AS region, CAST(year((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS annee,
       CAST(weekofyear((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS week, avg(temperature_c) AS temp_moy
FROM obs 
GROUP BY 1, 2, 3)
SELECT region, annee, week, count(*) AS n_rows FROM regional_consumption r
WHERE region IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.region = r.region AND m.annee = r.annee AND m.week = r.week)
GROUP BY 1, 2, 3
