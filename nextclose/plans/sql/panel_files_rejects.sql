-- uses: panel_headers, panel_lines
SELECT file_id, 1 AS line_no, file_name, if(csv_text != '', 'bad_header', 'empty_file') AS reason,
       if(csv_text != '', lines[1], NULL) AS line_text
FROM panel_headers WHERE NOT is_usable
UNION ALL
SELECT file_id, line_no, file_name, if(len(fields) = len(header), 'bad_date', 'field_count'),
       line_text
FROM panel_lines WHERE line_text != '' AND trade_date IS NULL
