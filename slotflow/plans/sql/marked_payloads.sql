SELECT line_id,
  CASE WHEN instr(line, '<') > 0 AND instr(line, '>>') > 0 AND instr(line, '<') + 2 <= instr(line, '>>')
       THEN substr(line, instr(line, '<') + 2, instr(line, '>>') - instr(line, '<') - 2) ELSE line END AS payload,
  instr(line, '<') > 0 AND instr(line, '>>') > 0 AND instr(line, '<') + 2 <= instr(line, '>>') AS marked
FROM server_lines WHERE file LIKE '%/gw.os.log%'
