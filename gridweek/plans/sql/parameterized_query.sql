-- Regional rows of one region and category.
SELECT zone_id, region, annee, week, categorie, valeur FROM regional_consumption
WHERE region = 'Provence-Alpes-Côte d''Azur' AND categorie = 'Entreprises'
