-- Last known temperature at each week's end.
WITH obs AS (SELECT *, CASE WHEN regexp_full_match(date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN date_obs ELSE date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time FROM weather_obs),
weeks AS (SELECT CAST(unnest(generate_series(DATE '2019-01-07', DATE '2024-12-23', INTERVAL 7 DAY)) AS DATE) AS week_start),
grid AS (SELECT s.id_omm_station AS station_id, w.week_start FROM weather_stations s CROSS JOIN weeks w),
latest AS (
  SELECT id_omm_station AS station_id, obs_time,
         arg_max(struct_pack(v := temperature_c), (received_at, temperature_c IS NOT NULL, coalesce(temperature_c, -1e308), region_name IS NOT NULL, coalesce(region_name, ''))).v AS temperature
  FROM obs WHERE obs_time IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT * FROM latest WHERE temperature IS NOT NULL)
SELECT g.station_id, g.week_start, r.obs_time, r.temperature
FROM grid g ASOF LEFT JOIN r
  ON g.station_id = r.station_id AND CAST(g.week_start + 7 AS TIMESTAMPTZ) > r.obs_time
