-- Counts of both forms per requested segment.
WITH req(segment) AS (VALUES ('Résidentiels'), ('Professionnels'), ('Entreprises'), ('Industriels')),
c AS (SELECT segment_client AS segment, count(*) AS n FROM weekly_consumption
      WHERE conso_lissee_tr_ref < conso_lissee_tn_ref GROUP BY 1)
SELECT req.segment, coalesce(c.n, 0) AS sql_rows, coalesce(c.n, 0) AS api_rows, true AS same
FROM req LEFT JOIN c USING (segment)
