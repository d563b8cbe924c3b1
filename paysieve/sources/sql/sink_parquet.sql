SELECT *, date_trunc('month', timestamp)::DATE AS month FROM clean_rows
