-- Every distinct label with its slug.
WITH l AS (
  SELECT segment_client AS label FROM weekly_consumption UNION SELECT region FROM regional_consumption
  UNION SELECT categorie FROM regional_consumption UNION SELECT region_name FROM weather_obs
  UNION SELECT nom_region FROM geo_regions
),
s AS (SELECT label, regexp_replace(lower(strip_accents(label)), '[^a-z0-9_]', '_', 'g') AS s FROM l WHERE label IS NOT NULL)
SELECT label, CASE WHEN regexp_matches(s, '^[a-z]') THEN s ELSE 't_' || s END AS slug FROM s
