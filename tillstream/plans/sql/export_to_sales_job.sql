WITH raw AS (SELECT regexp_replace(COLUMNS(* EXCLUDE (line_id)), '[\r\n]', '', 'g') FROM $day_split),
lines AS (SELECT * FROM $typed WHERE quantity >= 0)
SELECT * FROM $both_summaries
