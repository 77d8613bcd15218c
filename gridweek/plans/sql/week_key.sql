-- Calendar year, ISO year and ISO week of each instant.
WITH obs AS (SELECT *, CASE WHEN regexp_full_match(date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN date_obs ELSE date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time FROM weather_obs)
SELECT DISTINCT obs_time, CAST(year((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS cal_year,
       CAST(isoyear((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS iso_year, CAST(weekofyear((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS iso_week
FROM obs WHERE obs_time IS NOT NULL
