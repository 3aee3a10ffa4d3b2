SELECT line_id, file,
       list_filter(list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')),
                   lambda x: x <> '') AS tokens
FROM server_lines WHERE file LIKE '%/outcomes.log'
