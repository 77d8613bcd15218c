-- Mondays missing inside each series.
WITH s AS (
  SELECT DISTINCT zone_id, CASE trim(replace(lower(strip_accents(segment_client)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) WHEN 'residentiels' THEN 'Résidentiels' WHEN 'professionnels' THEN 'Professionnels' WHEN 'entreprises' THEN 'Entreprises' END AS segment, date_debut FROM weekly_consumption
),
b AS (SELECT zone_id, segment, min(date_debut) AS f, max(date_debut) AS l FROM s WHERE segment IS NOT NULL GROUP BY 1, 2),
g AS (SELECT zone_id, segment, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) AS date_debut FROM b)
SELECT * FROM g EXCEPT SELECT * FROM s
