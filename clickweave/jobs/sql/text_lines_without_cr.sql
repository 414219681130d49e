SELECT line_id, file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM word_lines
