-- Last received version of each reading.
WITH obs AS (SELECT *, CASE WHEN regexp_full_match(date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN date_obs ELSE date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time FROM weather_obs)
SELECT id_omm_station AS station_id, obs_time,
       arg_max(struct_pack(v := region_name), (received_at, temperature_c IS NOT NULL, coalesce(temperature_c, -1e308), region_name IS NOT NULL, coalesce(region_name, ''))).v AS region,
       arg_max(struct_pack(v := temperature_c), (received_at, temperature_c IS NOT NULL, coalesce(temperature_c, -1e308), region_name IS NOT NULL, coalesce(region_name, ''))).v AS temperature,
       max(received_at) AS received_at, count(*) AS n_received
FROM obs WHERE obs_time IS NOT NULL GROUP BY 1, 2
