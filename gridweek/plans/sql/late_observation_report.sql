-- Late rows and longest delay per canonical region and week.
WITH o AS (
  SELECT g.nom_region AS region, CASE WHEN regexp_full_match(w.date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(w.date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN w.date_obs ELSE w.date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time, w.received_at
  FROM weather_obs w JOIN geo_regions g ON trim(replace(lower(strip_accents(w.region_name)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) = trim(replace(lower(strip_accents(g.nom_region)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13))
)
SELECT region, CAST(isoyear((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS annee, CAST(weekofyear((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS week,
       count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(obs_time) > 3 * 86400000000) AS n_late,
       max((epoch_us(received_at) - epoch_us(obs_time)) / 3600000000.0) AS max_delay_hours
FROM o WHERE obs_time IS NOT NULL GROUP BY 1, 2, 3
