SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff, CAST(abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) - TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) AS INTEGER) AS EloDiff FROM games
