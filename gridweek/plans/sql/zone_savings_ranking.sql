-- Top ten zones by savings per region code and year.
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
z AS (SELECT zone_id, CAST(isoyear(date_debut) AS INTEGER) AS year, 1 - sum(conso_tr) / sum(conso_tn) AS savings
      FROM current_rows WHERE conso_tr IS NOT NULL AND conso_tn IS NOT NULL
      GROUP BY 1, 2 HAVING sum(conso_tn) <> 0),
r AS (SELECT d.code_region, z.year, z.zone_id, z.savings,
             row_number() OVER (PARTITION BY d.code_region, z.year ORDER BY z.savings DESC, z.zone_id) AS rank
      FROM z JOIN delivery_zones d USING (zone_id))
SELECT code_region, year, CAST(rank AS INTEGER) AS rank, zone_id, savings FROM r WHERE rank <= 10
