-- Yearly totals at four levels.
WITH current_rows AS (
  SELECT zone_id, segment, date_debut,
         r.date_fin, r.week, r.conso_tr, r.conso_tn, r.nb_points_soutirage,
         max_pub AS date_publication, n_versions
  FROM (
  SELECT zone_id, segment, date_debut,
         arg_max(struct_pack(date_fin := date_fin, week := week, conso_tr := conso_lissee_tr_ref,
                             conso_tn := conso_lissee_tn_ref, nb_points_soutirage := nb_points_soutirage),
                 (date_publication, date_fin IS NOT NULL, coalesce(date_fin, DATE '0001-01-01'), week IS NOT NULL, coalesce(week, -2147483648), conso_lissee_tr_ref IS NOT NULL, coalesce(conso_lissee_tr_ref, -1e308), conso_lissee_tn_ref IS NOT NULL, coalesce(conso_lissee_tn_ref, -1e308), nb_points_soutirage IS NOT NULL, coalesce(nb_points_soutirage, -2147483648))) AS r,
         max(date_publication) AS max_pub,
         count(DISTINCT date_publication) AS n_versions
  FROM (SELECT DISTINCT *, CASE trim(replace(lower(strip_accents(segment_client)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) WHEN 'residentiels' THEN 'Résidentiels' WHEN 'professionnels' THEN 'Professionnels' WHEN 'entreprises' THEN 'Entreprises' END AS segment FROM weekly_consumption)
  WHERE segment IS NOT NULL
  GROUP BY zone_id, segment, date_debut
  )
),
r AS (SELECT g.nom_region AS region, CAST(isoyear(c.date_debut) AS INTEGER) AS year, c.segment, c.conso_tr, c.conso_tn
      FROM current_rows c JOIN delivery_zones z USING (zone_id) JOIN geo_regions g ON g.code_region = z.code_region)
SELECT 'region_year_segment' AS level, region, year, segment, sum(conso_tr) AS conso_tr, sum(conso_tn) AS conso_tn FROM r GROUP BY 2, 3, 4
UNION ALL SELECT 'region_year', region, year, NULL, sum(conso_tr), sum(conso_tn) FROM r GROUP BY 2, 3
UNION ALL SELECT 'year', NULL, year, NULL, sum(conso_tr), sum(conso_tn) FROM r GROUP BY 3
UNION ALL SELECT 'total', NULL, NULL, NULL, sum(conso_tr), sum(conso_tn) FROM r
