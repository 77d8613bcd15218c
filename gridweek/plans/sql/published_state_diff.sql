-- Figures that differ between the states of 2024-07-01 and 2024-10-01.
WITH before AS (  SELECT zone_id, segment, date_debut,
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
  WHERE segment IS NOT NULL AND date_publication < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  GROUP BY zone_id, segment, date_debut
  )),
after AS (  SELECT zone_id, segment, date_debut,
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
  WHERE segment IS NOT NULL AND date_publication < TIMESTAMPTZ '2024-10-01 00:00:00+00'
  GROUP BY zone_id, segment, date_debut
  ))
SELECT coalesce(a.zone_id, b.zone_id) AS zone_id, coalesce(a.segment, b.segment) AS segment,
       coalesce(a.date_debut, b.date_debut) AS date_debut,
       CASE WHEN b.zone_id IS NULL THEN 'added' WHEN a.zone_id IS NULL THEN 'lost' ELSE 'revised' END AS change,
       b.conso_tr AS tr_old, a.conso_tr AS tr_new, b.conso_tn AS tn_old, a.conso_tn AS tn_new,
       b.nb_points_soutirage AS points_old, a.nb_points_soutirage AS points_new
FROM before b FULL JOIN after a ON a.zone_id = b.zone_id AND a.segment = b.segment AND a.date_debut = b.date_debut
WHERE a.zone_id IS NULL OR b.zone_id IS NULL OR a.conso_tr IS DISTINCT FROM b.conso_tr
   OR a.conso_tn IS DISTINCT FROM b.conso_tn OR a.nb_points_soutirage IS DISTINCT FROM b.nb_points_soutirage
