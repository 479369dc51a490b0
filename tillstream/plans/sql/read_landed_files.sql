SELECT * EXCLUDE (bucket_name, object_name, path, is_first, is_newest) FROM $file_records
