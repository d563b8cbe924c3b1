SELECT * FROM clean_rows QUALIFY timestamp = max(timestamp) OVER ()
