-- Separator counts of the three CSV headers.
SELECT * FROM (VALUES
  ('consumption_semicolon.csv', 8, 0, ';'),
  ('consumption_comma.csv', 0, 8, ','),
  ('weather_semicolon.csv', 7, 0, ';')) t(file, semicolons, commas, delimiter)
