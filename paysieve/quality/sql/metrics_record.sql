SELECT total_records, null_counts, invalid_count FROM (SELECT $quality_metrics FROM checked_rows)
