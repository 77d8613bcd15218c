-- Change against the figure 364 days earlier, by cause.
WITH figures AS (SELECT * FROM (  SELECT zone_id, segment, date_debut,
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
  )) WHERE conso_tr IS NOT NULL AND conso_tn IS NOT NULL),
pairs AS (
  SELECT b.zone_id, b.segment, CAST(isoyear(b.date_debut) AS INTEGER) AS annee, b.conso_tr AS tr, b.conso_tn AS tn,
         a.conso_tr AS tr0, a.conso_tn AS tn0, b.nb_points_soutirage / a.nb_points_soutirage AS g
  FROM figures b JOIN figures a ON a.zone_id = b.zone_id AND a.segment = b.segment AND a.date_debut + 364 = b.date_debut
  WHERE a.nb_points_soutirage > 0 AND b.nb_points_soutirage > 0)
SELECT r.nom_region AS region, segment, annee, count(*) AS n_pairs, sum(tr0) AS previous, sum(tr) AS actual,
       sum(tr) - sum(tr0) AS change, sum((g - 1) * tr0) AS points_effect, sum(tn - g * tn0) AS normal_effect,
       sum((tr - tn) - g * (tr0 - tn0)) AS saving_effect
FROM pairs JOIN delivery_zones z USING (zone_id) JOIN geo_regions r USING (code_region)
GROUP BY ALL
