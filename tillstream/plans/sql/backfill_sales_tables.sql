WITH lines AS (SELECT * FROM $file_lines WHERE is_newest AND starts_with(object_name, 'day_wise/'))
SELECT * FROM $both_summaries
