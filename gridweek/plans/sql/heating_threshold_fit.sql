-- Heating threshold by grid search.
WITH canon AS (
  SELECT g.nom_region AS region, CASE trim(replace(lower(strip_accents(r.categorie)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) WHEN 'residentiels' THEN 'Résidentiels' WHEN 'professionnels' THEN 'Professionnels' WHEN 'entreprises' THEN 'Entreprises' END AS categorie, r.annee, r.week, r.zone_id, r.valeur
  FROM (SELECT DISTINCT * FROM regional_consumption) r
  JOIN geo_regions g ON trim(replace(lower(strip_accents(r.region)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) = trim(replace(lower(strip_accents(g.nom_region)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13))
),
totals AS (
  SELECT region, categorie, annee, week, sum(valeur) AS valeur, count(DISTINCT zone_id) AS n_zones
  FROM canon WHERE categorie IS NOT NULL GROUP BY 1, 2, 3, 4
),
cobs AS (
  SELECT w.*, g.nom_region AS region, CASE WHEN regexp_full_match(w.date_obs, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
          THEN TRY_CAST(CASE WHEN regexp_matches(w.date_obs, '(Z|[+-]\d{2}:\d{2})$') THEN w.date_obs ELSE w.date_obs || 'Z' END AS TIMESTAMPTZ) END AS obs_time
  FROM weather_obs w JOIN geo_regions g ON trim(replace(lower(strip_accents(w.region_name)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) = trim(replace(lower(strip_accents(g.nom_region)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13))
),
latest AS (
  SELECT id_omm_station, obs_time,
         arg_max(struct_pack(v := region), (received_at, temperature_c IS NOT NULL, coalesce(temperature_c, -1e308), region IS NOT NULL, coalesce(region, ''))).v AS region,
         arg_max(struct_pack(v := temperature_c), (received_at, temperature_c IS NOT NULL, coalesce(temperature_c, -1e308), region IS NOT NULL, coalesce(region, ''))).v AS temperature
  FROM cobs WHERE obs_time IS NOT NULL
  GROUP BY id_omm_station, obs_time
),
weekly_clean AS (
  SELECT region, CAST(isoyear((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS annee,
         CAST(weekofyear((DATE '1970-01-01' + CAST(floor(epoch_us(obs_time) / 86400000000) AS INTEGER))) AS INTEGER) AS week,
         count(temperature) AS n_readings, avg(temperature) AS temp_moy
  FROM latest GROUP BY 1, 2, 3
),
pairs AS (
  SELECT t.region, t.categorie, t.valeur AS total, c.temp_moy
  FROM totals t JOIN weekly_clean c USING (region, annee, week)
  WHERE t.valeur IS NOT NULL AND c.temp_moy IS NOT NULL
),
grid AS (SELECT 8.0 + 0.5 * i AS threshold FROM range(25) t(i)),
x AS (SELECT p.region, p.categorie, g.threshold, p.total AS y, greatest(0.0, g.threshold - p.temp_moy) AS x FROM pairs p, grid g),
f AS (SELECT region, categorie, threshold, count(*) AS n_weeks, regr_slope(y, x) AS gradient, regr_intercept(y, x) AS base,
             count(*) * (var_pop(y) - covar_pop(x, y) * covar_pop(x, y) / var_pop(x)) AS sse
      FROM x GROUP BY 1, 2, 3 HAVING count(*) >= 5 AND var_pop(x) > 0),
b AS (SELECT *, min(sse) OVER (PARTITION BY region, categorie) AS best FROM f),
c AS (SELECT *, row_number() OVER (PARTITION BY region, categorie ORDER BY threshold) AS rn
      FROM b WHERE sse <= best * (1 + 1e-9) + 1e-12)
SELECT region, categorie, n_weeks, threshold, base, gradient, greatest(sse, 0.0) AS sse FROM c WHERE rn = 1
