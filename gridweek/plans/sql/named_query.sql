-- Result of catalog key sql.entreprises.ref.
SELECT date_fin, week, segment_client AS segment,
       conso_lissee_tr_ref AS conso_tr, conso_lissee_tn_ref AS conso_tn
FROM weekly_consumption
WHERE segment_client IN ('Entreprises') AND conso_lissee_tr_ref < conso_lissee_tn_ref
