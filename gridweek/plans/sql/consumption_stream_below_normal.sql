-- Alerts: distinct below-normal rows with a canonical segment.
SELECT zone_id, segment, date_debut, date_publication,
       conso_lissee_tr_ref AS conso_tr, conso_lissee_tn_ref AS conso_tn
FROM (SELECT DISTINCT *, CASE trim(replace(lower(strip_accents(segment_client)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) WHEN 'residentiels' THEN 'Résidentiels' WHEN 'professionnels' THEN 'Professionnels' WHEN 'entreprises' THEN 'Entreprises' END AS segment FROM weekly_consumption)
WHERE segment IS NOT NULL AND conso_lissee_tr_ref < conso_lissee_tn_ref
