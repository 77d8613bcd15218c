-- Weekly mean per region text of rows arriving in time.
WITH obs AS (SELECT *, CASE WHEN regexp_full_match(date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN date_obs ELSE date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time FROM weather_obs),
obsd AS (SELECT *, (DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER)) AS day FROM obs),
k AS (SELECT *, CAST(day - CAST(isodow(day) - 1 AS INTEGER) + 7 + 14 AS TIMESTAMPTZ) AS deadline FROM obsd WHERE obs_time IS NOT NULL)
SELECT region_name AS region, CAST(year(day) AS INTEGER) AS annee, CAST(weekofyear(day) AS INTEGER) AS week,
       count(*) AS n_rows, avg(temperature_c) AS temp_moy
FROM k WHERE received_at <= deadline GROUP BY 1, 2, 3
