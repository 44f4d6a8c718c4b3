SELECT DISTINCT path, pos, line FROM pgn_lines WHERE line <> '' AND NOT starts_with(line, '[UTCTime ')
