-- Each dropped file's lines and header fields.
SELECT file_id, file_name, csv_text,
       string_split(replace(if(starts_with(csv_text, chr(65279)), csv_text[2:], csv_text),
                            chr(13) || chr(10), chr(10)), chr(10)) AS lines,
       string_split(lines[1], ',') AS header,
       coalesce(header[1] IN ('Date', 'DATE'), false) AS is_usable
FROM panel_files
