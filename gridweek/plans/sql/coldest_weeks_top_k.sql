-- Five coldest weeks per region.
WITH obs AS (SELECT *, CASE WHEN regexp_full_match(date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN date_obs ELSE date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time FROM weather_obs),
m AS (SELECT region_name AS region, CAST(year((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS annee,
             CAST(weekofyear((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS week, avg(temperature_c) AS temp_moy
      FROM obs WHERE region_name IN (SELECT nom_region FROM geo_regions) GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY temp_moy, annee, week) AS rank
      FROM m WHERE annee IS NOT NULL AND week IS NOT NULL AND temp_moy IS NOT NULL)
SELECT region, CAST(rank AS INTEGER) AS rank, annee, week, temp_moy FROM r WHERE rank <= 5
