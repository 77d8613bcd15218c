-- Yearly savings per region and segment from current zone rows.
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
)
SELECT g.nom_region AS region, c.segment, CAST(isoyear(c.date_debut) AS INTEGER) AS year,
       sum(c.conso_tr) AS actual, sum(c.conso_tn) AS normal,
       CASE WHEN sum(c.conso_tn) <> 0 THEN 1 - sum(c.conso_tr) / sum(c.conso_tn) END AS savings_rate,
       count(*) AS n_rows
FROM current_rows c JOIN delivery_zones z USING (zone_id) JOIN geo_regions g ON g.code_region = z.code_region
WHERE c.conso_tr IS NOT NULL AND c.conso_tn IS NOT NULL
GROUP BY 1, 2, 3
