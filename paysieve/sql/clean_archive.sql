-- The clean rows of the archive.
SELECT DISTINCT * FROM typed_archive WHERE $passes_cleaning
