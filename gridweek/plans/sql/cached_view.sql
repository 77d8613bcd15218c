-- The view finally holds weekly consumption.
SELECT * FROM weekly_consumption
