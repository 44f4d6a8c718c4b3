SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff FROM (SELECT *, row_number() OVER (PARTITION BY Site ORDER BY "GameID" ASC NULLS FIRST, "Month" ASC NULLS FIRST, "UTCDate" ASC NULLS FIRST, "Event" ASC NULLS FIRST, "TimeControl" ASC NULLS FIRST, "Opening" ASC NULLS FIRST, "ECO" ASC NULLS FIRST, "Site" ASC NULLS FIRST, "Termination" ASC NULLS FIRST, "Moves" ASC NULLS FIRST, "Result" ASC NULLS FIRST, "White" ASC NULLS FIRST, "WhiteTitle" ASC NULLS FIRST, "WhiteElo" ASC NULLS FIRST, "WhiteRatingDiff" ASC NULLS FIRST, "Black" ASC NULLS FIRST, "BlackTitle" ASC NULLS FIRST, "BlackElo" ASC NULLS FIRST, "BlackRatingDiff" ASC NULLS FIRST) AS rn FROM games WHERE Site IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT DISTINCT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff FROM games WHERE Site IS NULL
