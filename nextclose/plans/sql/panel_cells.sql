-- The fields of the accepted lines.
-- uses: panel_lines
SELECT *, regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') AS is_decimal
FROM (SELECT file_id, line_no, trade_date, generate_subscripts(fields, 1)::INTEGER AS column_no,
             unnest(header) AS column_name, unnest(fields) AS cell
      FROM panel_lines WHERE trade_date IS NOT NULL)
