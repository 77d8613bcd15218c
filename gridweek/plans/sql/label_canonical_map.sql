-- Every raw label with its canonical label.
WITH l AS (
  SELECT 'weekly_consumption.segment_client' AS source, segment_client AS label, count(*) AS n_rows FROM weekly_consumption GROUP BY 2
  UNION ALL SELECT 'regional_consumption.categorie', categorie, count(*) FROM regional_consumption GROUP BY 2
  UNION ALL SELECT 'regional_consumption.region', region, count(*) FROM regional_consumption GROUP BY 2
  UNION ALL SELECT 'weather_obs.region_name', region_name, count(*) FROM weather_obs GROUP BY 2
)
SELECT l.source, l.label,
       CASE WHEN l.source LIKE '%segment_client' OR l.source LIKE '%categorie' THEN CASE trim(replace(lower(strip_accents(l.label)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) WHEN 'residentiels' THEN 'Résidentiels' WHEN 'professionnels' THEN 'Professionnels' WHEN 'entreprises' THEN 'Entreprises' END
            ELSE (SELECT g.nom_region FROM geo_regions g WHERE trim(replace(lower(strip_accents(g.nom_region)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) = trim(replace(lower(strip_accents(l.label)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13))) END AS canonical,
       l.n_rows
FROM l WHERE l.label IS NOT NULL
