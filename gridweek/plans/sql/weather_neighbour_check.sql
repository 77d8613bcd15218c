-- Readings against the median of up to five stations nearby.
WITH obs AS (SELECT *, CASE WHEN regexp_full_match(date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN date_obs ELSE date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time FROM weather_obs),
latest AS (SELECT id_omm_station AS station_id, obs_time,
       arg_max(struct_pack(v := region_name), (received_at, temperature_c IS NOT NULL, coalesce(temperature_c, -1e308), region_name IS NOT NULL, coalesce(region_name, ''))).v AS region,
       arg_max(struct_pack(v := temperature_c), (received_at, temperature_c IS NOT NULL, coalesce(temperature_c, -1e308), region_name IS NOT NULL, coalesce(region_name, ''))).v AS temperature,
       max(received_at) AS received_at, count(*) AS n_received
FROM obs WHERE obs_time IS NOT NULL GROUP BY 1, 2),
readings AS (SELECT station_id, obs_time, temperature FROM latest
             WHERE temperature IS NOT NULL AND station_id IN (SELECT id_omm_station FROM weather_stations)),
distances AS (
  SELECT a.id_omm_station AS station_id, b.id_omm_station AS neighbour_id,
         2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS km
  FROM weather_stations a JOIN weather_stations b ON a.id_omm_station <> b.id_omm_station),
near AS (SELECT * FROM distances WHERE km <= 150
         QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY km, neighbour_id) <= 5),
pairs AS (
  SELECT r.*, n.neighbour_id, r.temperature - o.temperature AS apart
  FROM readings r JOIN near n USING (station_id) JOIN readings o ON o.station_id = n.neighbour_id AND o.obs_time = r.obs_time),
usual AS (SELECT station_id, neighbour_id, median(apart) AS usual FROM pairs GROUP BY ALL),
compared AS (SELECT station_id, obs_time, count(*) AS n, round(median(apart - usual), 3) AS deviation
             FROM pairs JOIN usual USING (station_id, neighbour_id) GROUP BY ALL)
SELECT station_id, obs_time, temperature, coalesce(n, 0) AS n_neighbours, deviation,
       coalesce(n >= 2 AND abs(deviation) > 12, false) AS is_suspect
FROM readings LEFT JOIN compared USING (station_id, obs_time)
