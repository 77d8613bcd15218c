-- Totals against the same week of the previous year.
WITH canon AS (
  SELECT g.nom_region AS region, CASE trim(replace(lower(strip_accents(r.categorie)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) WHEN 'residentiels' THEN 'Résidentiels' WHEN 'professionnels' THEN 'Professionnels' WHEN 'entreprises' THEN 'Entreprises' END AS categorie, r.annee, r.week, r.zone_id, r.valeur
  FROM (SELECT DISTINCT * FROM regional_consumption) r
  JOIN geo_regions g ON trim(replace(lower(strip_accents(r.region)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) = trim(replace(lower(strip_accents(g.nom_region)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13))
),
totals AS (
  SELECT region, categorie, annee, week, sum(valeur) AS valeur, count(DISTINCT zone_id) AS n_zones
  FROM canon WHERE categorie IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT a.region, a.categorie, a.annee, a.week, a.valeur AS total, b.valeur AS prev_total,
       CASE WHEN b.valeur <> 0 THEN a.valeur / b.valeur - 1 END AS change
FROM totals a LEFT JOIN totals b
  ON a.region = b.region AND a.categorie = b.categorie AND a.week = b.week AND b.annee = a.annee - 1
