WITH lines AS $valid_lines
SELECT * FROM $both_summaries
