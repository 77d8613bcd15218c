-- Regional rows of Bretagne and Entreprises.
SELECT * FROM regional_consumption WHERE region = 'Bretagne' AND categorie = 'Entreprises'
