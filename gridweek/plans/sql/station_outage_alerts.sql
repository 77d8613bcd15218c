-- Gaps of over 24 hours between a station's rows, and stations silent at the end.
WITH arrivals AS (SELECT DISTINCT id_omm_station AS station_id, received_at FROM weather_obs),
gaps AS (SELECT *, lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS resumed_at,
                max(received_at) OVER () AS latest FROM arrivals)
SELECT station_id, received_at AS silent_since, received_at + INTERVAL 24 HOUR AS alert_at, resumed_at
FROM gaps WHERE coalesce(resumed_at, latest) > received_at + INTERVAL 24 HOUR
