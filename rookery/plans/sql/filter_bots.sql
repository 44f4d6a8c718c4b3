SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff FROM games WHERE (WhiteTitle IS DISTINCT FROM 'BOT') AND (BlackTitle IS DISTINCT FROM 'BOT')
