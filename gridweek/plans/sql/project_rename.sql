-- Weekly consumption projected to the result columns.
SELECT date_fin, week, segment_client AS segment, conso_lissee_tr_ref AS conso_tr, conso_lissee_tn_ref AS conso_tn FROM weekly_consumption
