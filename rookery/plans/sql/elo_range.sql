SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff, CAST(CASE WHEN CAST(floor((CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) + TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) / 600.0) * 300 AS BIGINT) <= 300 THEN 0 WHEN CAST(floor((CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) + TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) / 600.0) * 300 AS BIGINT) > 3000 THEN 3000 ELSE CAST(floor((CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) + TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) / 600.0) * 300 AS BIGINT) END AS INTEGER) AS EloRange FROM games
