-- Daily statistics per station.
WITH obs AS (SELECT *, CASE WHEN regexp_full_match(date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN date_obs ELSE date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time FROM weather_obs)
SELECT id_omm_station AS station_id, (DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER)) AS day, count(*) AS n_rows,
       min(temperature_c) AS t_min, max(temperature_c) AS t_max, avg(temperature_c) AS t_mean
FROM obs WHERE obs_time IS NOT NULL GROUP BY 1, 2
