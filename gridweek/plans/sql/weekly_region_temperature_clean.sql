-- Weekly mean per canonical region on clean readings.
WITH obs AS (
  SELECT w.*, g.nom_region AS region, CASE WHEN regexp_full_match(w.date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(w.date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN w.date_obs ELSE w.date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time
  FROM weather_obs w JOIN geo_regions g ON trim(replace(lower(strip_accents(w.region_name)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) = trim(replace(lower(strip_accents(g.nom_region)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13))
),
latest AS (
  SELECT id_omm_station, obs_time,
         arg_max(struct_pack(v := region), (received_at, temperature_c IS NOT NULL, coalesce(temperature_c, -1e308), region IS NOT NULL, coalesce(region, ''))).v AS region,
         arg_max(struct_pack(v := temperature_c), (received_at, temperature_c IS NOT NULL, coalesce(temperature_c, -1e308), region IS NOT NULL, coalesce(region, ''))).v AS temperature
  FROM obs WHERE obs_time IS NOT NULL
  GROUP BY id_omm_station, obs_time
),
weekly_clean AS (
  SELECT region, CAST(isoyear((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS annee,
         CAST(weekofyear((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS week,
         count(temperature) AS n_readings, avg(temperature) AS temp_moy
  FROM latest GROUP BY 1, 2, 3
)
SELECT region, annee, week, n_readings, temp_moy FROM weekly_clean
