-- Row counts of the table and two below-normal results.
SELECT 'weekly_consumption' AS target, count(*) AS rows FROM weekly_consumption
UNION ALL
SELECT 'below_normal_residentiels', count(*) FROM weekly_consumption
WHERE segment_client = 'Résidentiels' AND conso_lissee_tr_ref < conso_lissee_tn_ref
UNION ALL
SELECT 'below_normal_industriels', count(*) FROM weekly_consumption
WHERE segment_client = 'Industriels' AND conso_lissee_tr_ref < conso_lissee_tn_ref
