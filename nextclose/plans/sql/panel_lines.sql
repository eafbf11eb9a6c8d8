-- The lines after each usable header; trade_date is set on the accepted ones.
-- uses: panel_headers
SELECT *, string_split(line_text, ',') AS fields,
       if(len(fields) = len(header) AND fields[1] NOT LIKE '0000%'
          AND regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?'),
          try_cast(fields[1][:10] AS DATE), NULL) AS trade_date
FROM (SELECT file_id, file_name, header, generate_subscripts(lines, 1)::INTEGER AS line_no,
             unnest(lines) AS line_text
      FROM panel_headers WHERE is_usable)
WHERE line_no > 1
