-- Lines that are neither null nor blank.
SELECT line_id, file, line FROM text_lines WHERE line IS NOT NULL AND NOT regexp_matches(line, '^[\t\n\x0B\f\r\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
