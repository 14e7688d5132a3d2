-- Macro releases that have a value and a publication date.
SELECT * FROM macro_indicators WHERE indicator_value IS NOT NULL AND publication_date IS NOT NULL
