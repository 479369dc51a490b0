SELECT * EXCLUDE (line_id) FROM $day_split QUALIFY day_text = arg_min(day_text, line_id) OVER ()
