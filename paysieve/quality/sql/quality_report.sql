SELECT $quality_metrics FROM checked_rows
