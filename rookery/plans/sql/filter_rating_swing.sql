SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff FROM games WHERE coalesce(abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteRatingDiff AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT)) <= 20 AND abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(BlackRatingDiff AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT)) <= 20, false)
