SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff, list_filter([CASE WHEN NOT coalesce(regexp_matches(UTCDate, '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$') AND try_strptime(UTCDate, '%Y.%m.%d') IS NOT NULL, false) THEN 'date' END, CASE WHEN NOT (coalesce(regexp_matches(WhiteElo, '^[+-]?[0-9]+$'), false) AND coalesce(regexp_matches(BlackElo, '^[+-]?[0-9]+$'), false)) THEN 'elo' END, CASE WHEN coalesce(regexp_matches(UTCDate, '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$') AND try_strptime(UTCDate, '%Y.%m.%d') IS NOT NULL, false) AND strftime(try_strptime(UTCDate, '%Y.%m.%d'), '%Y-%m') <> Month THEN 'month' END, CASE WHEN Moves IS NULL THEN 'moves' END, CASE WHEN NOT coalesce(Result IN ('1-0', '0-1', '1/2-1/2', '*'), false) THEN 'result' END, CASE WHEN Site IS NULL THEN 'site' END], lambda x: x IS NOT NULL) AS problems FROM games
