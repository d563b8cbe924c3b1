SELECT conformity_percentage FROM (SELECT $quality_metrics FROM checked_rows)
