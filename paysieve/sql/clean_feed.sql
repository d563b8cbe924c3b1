-- The distinct clean transactions of the feed.
SELECT DISTINCT * EXCLUDE (message_id, batch_no, arrived_at) FROM usable_feed
