SELECT path, pos, line, CASE WHEN starts_with(line, '1.') THEN 'Moves' ELSE regexp_extract(line, '\[(\S*)\s', 1) END AS Key, CASE WHEN starts_with(line, '1.') THEN line ELSE regexp_extract(line, '(?s)"(.*)"', 1) END AS Value FROM (SELECT DISTINCT path, pos, line FROM pgn_lines)
