-- Weekly mean with weeks in each region's time zone.
WITH obs AS (SELECT *, CASE WHEN regexp_full_match(date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN date_obs ELSE date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time FROM weather_obs),
l AS (SELECT g.nom_region AS region, CAST(timezone(g.fuseau, o.obs_time) AS DATE) AS day, o.temperature_c
      FROM obs o JOIN geo_regions g ON o.region_name = g.nom_region WHERE o.obs_time IS NOT NULL)
SELECT region, CAST(isoyear(day) AS INTEGER) AS annee, CAST(weekofyear(day) AS INTEGER) AS week, avg(temperature_c) AS temp_moy
FROM l GROUP BY 1, 2, 3
