-- Every raw row with its canonical segment and reason.
WITH r AS (SELECT w.*, CASE trim(replace(lower(strip_accents(w.segment_client)), '-', ' '), ' ' || chr(160) || chr(9) || chr(10) || chr(13)) WHEN 'residentiels' THEN 'Résidentiels' WHEN 'professionnels' THEN 'Professionnels' WHEN 'entreprises' THEN 'Entreprises' END AS segment, z.zone_id IS NOT NULL AS known
           FROM weekly_consumption w LEFT JOIN delivery_zones z USING (zone_id))
SELECT zone_id, segment_client AS segment_text, date_debut, date_publication, segment,
       CASE WHEN segment IS NULL THEN 'unknown_segment' WHEN NOT known THEN 'unknown_zone'
            WHEN date_fin IS NULL THEN 'missing_end_date'
            WHEN conso_lissee_tr_ref IS NULL OR conso_lissee_tn_ref IS NULL THEN 'missing_measure' END AS reason
FROM r
