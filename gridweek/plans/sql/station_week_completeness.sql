-- Distinct hourly times per station and week.
WITH obs AS (SELECT *, CASE WHEN regexp_full_match(date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN date_obs ELSE date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time FROM weather_obs),
weeks AS (SELECT CAST(unnest(generate_series(DATE '2019-01-07', DATE '2024-12-23', INTERVAL 7 DAY)) AS DATE) AS week_start),
grid AS (SELECT s.id_omm_station AS station_id, w.week_start FROM weather_stations s CROSS JOIN weeks w),
t AS (SELECT DISTINCT id_omm_station AS station_id, obs_time FROM obs WHERE obs_time IS NOT NULL),
c AS (SELECT station_id, (DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER)) - CAST((isodow((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) - 1) AS INTEGER) AS week_start, count(*) AS n
      FROM t GROUP BY 1, 2)
SELECT g.station_id, g.week_start, coalesce(c.n, 0) AS n_times, coalesce(c.n, 0) / 168.0 AS completeness
FROM grid g LEFT JOIN c USING (station_id, week_start)
