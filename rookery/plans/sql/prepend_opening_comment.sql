SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, '{ ' || ECO || ' ' || Opening || ' } ' || Moves AS Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff FROM games
