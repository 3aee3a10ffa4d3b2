SELECT line_id, nullif(string_split(line, ';')[1], '') AS line, nullif(string_split(line, ';')[2], '') AS losses
FROM server_lines WHERE file LIKE '%/losses.log'
