-- A CSV round trip keeps every row.
SELECT * FROM weekly_consumption
