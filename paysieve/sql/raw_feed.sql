-- The feed, with times as plain UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(timestamp)) AS timestamp,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at
)
FROM txn_feed
