SELECT path, pos, line, CAST((CASE WHEN starts_with(line, '1.') THEN 'Moves' ELSE regexp_extract(line, '\[(\S*)\s', 1) END) = 'Event' AS INTEGER) AS StartOfGame FROM (SELECT DISTINCT path, pos, line FROM pgn_lines)
