SELECT path FROM $uploads WHERE is_csv
EXCEPT
SELECT path FROM $notices
