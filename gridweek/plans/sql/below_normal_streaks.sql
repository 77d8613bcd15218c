-- Runs of consecutive below-normal national weeks.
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
national AS (
  SELECT segment, date_debut, sum(conso_tr) AS actual, sum(conso_tn) AS normal, count(*) AS n_zones
  FROM current_rows WHERE conso_tr IS NOT NULL AND conso_tn IS NOT NULL
  GROUP BY segment, date_debut
),
b AS (SELECT segment, date_debut,
             date_debut - 7 * CAST(row_number() OVER (PARTITION BY segment ORDER BY date_debut) AS INTEGER) AS island
      FROM national WHERE actual < normal)
SELECT segment, min(date_debut) AS streak_start, max(date_debut) AS streak_end, CAST(count(*) AS INTEGER) AS n_weeks
FROM b GROUP BY segment, island
