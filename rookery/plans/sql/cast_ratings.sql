SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS WhiteElo, TRY_CAST(NULLIF(regexp_extract(CAST(WhiteRatingDiff AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS WhiteRatingDiff, Black, BlackTitle, TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BlackElo, TRY_CAST(NULLIF(regexp_extract(CAST(BlackRatingDiff AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BlackRatingDiff FROM games
