WITH lines AS (SELECT * FROM $file_lines WHERE is_first AND path IN (SELECT path FROM $notices))
SELECT * FROM $both_summaries
