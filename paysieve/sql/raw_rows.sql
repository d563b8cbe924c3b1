-- The export, with times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM transactions
