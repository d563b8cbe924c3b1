SELECT
    count(*) AS total_records,
    coalesce(sum(null_cells), 0)::BIGINT AS null_counts,
    count(*) FILTER (copy_no > 1) AS duplicate_count,
    count(*) FILTER (number < 0) + count(number) AS invalid_count,
    total_records - null_counts - duplicate_count - invalid_count AS valid_records,
    100 * valid_records / nullif(total_records, 0) AS conformity_percentage
FROM checked_rows
