SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff, coalesce(TRY_CAST(list_extract(regexp_extract_all(Moves, '([0-9]+)\.(?:\.\.)? ', 1), -1) AS INTEGER), 0) AS NumberOfMoves FROM games
