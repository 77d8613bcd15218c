-- Versions with validity intervals.
WITH pubs AS (
  SELECT zone_id, segment, date_debut, date_publication,
         arg_max(struct_pack(conso_tr := conso_lissee_tr_ref, conso_tn := conso_lissee_tn_ref), (date_fin IS NOT NULL, coalesce(date_fin, DATE '0001-01-01'), week IS NOT NULL, coalesce(week, -2147483648), conso_lissee_tr_ref IS NOT NULL, coalesce(conso_lissee_tr_ref, -1e308), conso_lissee_tn_ref IS NOT NULL, coalesce(conso_lissee_tn_ref, -1e308), nb_points_soutirage IS NOT NULL, coalesce(nb_points_soutirage, -2147483648))) AS r
  FROM (SELECT *, CASE trim(replace(lower(strip_accents(segment_client)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) WHEN 'residentiels' THEN 'Résidentiels' WHEN 'professionnels' THEN 'Professionnels' WHEN 'entreprises' THEN 'Entreprises' END AS segment FROM weekly_consumption)
  WHERE segment IS NOT NULL
  GROUP BY zone_id, segment, date_debut, date_publication
)
SELECT zone_id, segment, date_debut,
       CAST(row_number() OVER w AS INTEGER) AS version, r.conso_tr, r.conso_tn,
       date_publication AS valid_from, lead(date_publication) OVER w AS valid_to,
       lead(date_publication) OVER w IS NULL AS is_current
FROM pubs
WINDOW w AS (PARTITION BY zone_id, segment, date_debut ORDER BY date_publication)
