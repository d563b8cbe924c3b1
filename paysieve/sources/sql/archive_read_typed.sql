SELECT * FROM typed_archive
