WITH lines AS $valid_lines
SELECT * EXCLUDE (summary) FROM $both_summaries WHERE summary = 'country'
