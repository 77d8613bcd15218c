-- Relative change of actual consumption between first and latest publication.
WITH pubs AS (
  SELECT zone_id, segment, date_debut, date_publication,
         arg_max(struct_pack(tr := conso_lissee_tr_ref), (date_fin IS NOT NULL, coalesce(date_fin, DATE '0001-01-01'), week IS NOT NULL, coalesce(week, -2147483648), conso_lissee_tr_ref IS NOT NULL, coalesce(conso_lissee_tr_ref, -1e308), conso_lissee_tn_ref IS NOT NULL, coalesce(conso_lissee_tn_ref, -1e308), nb_points_soutirage IS NOT NULL, coalesce(nb_points_soutirage, -2147483648))).tr AS tr
  FROM (SELECT *, CASE trim(replace(lower(strip_accents(segment_client)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) WHEN 'residentiels' THEN 'Résidentiels' WHEN 'professionnels' THEN 'Professionnels' WHEN 'entreprises' THEN 'Entreprises' END AS segment FROM weekly_consumption)
  WHERE segment IS NOT NULL
  GROUP BY zone_id, segment, date_debut, date_publication
),
k AS (
  SELECT zone_id, segment, date_debut,
         arg_min(struct_pack(v := tr), date_publication).v AS first_tr,
         arg_max(struct_pack(v := tr), date_publication).v AS latest_tr,
         count(*) AS n_versions
  FROM pubs GROUP BY 1, 2, 3
),
r AS (SELECT *, latest_tr / first_tr - 1 AS change FROM k
      WHERE n_versions > 1 AND first_tr IS NOT NULL AND latest_tr IS NOT NULL AND first_tr <> 0)
SELECT zone_id, segment, count(*) AS n_revised_weeks, avg(change) AS mean_change, max(abs(change)) AS max_abs_change
FROM r GROUP BY 1, 2
