-- Every line of the word files, unchanged.
SELECT line_id, file, line FROM text_lines
