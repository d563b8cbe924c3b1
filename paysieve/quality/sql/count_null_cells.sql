SELECT coalesce(sum(null_cells), 0)::BIGINT AS null_counts FROM checked_rows
