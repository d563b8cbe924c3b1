-- The messages that pass cleaning, copies included.
SELECT *
FROM (SELECT * REPLACE ($number(amount) AS amount) FROM raw_feed)
WHERE $passes_cleaning
