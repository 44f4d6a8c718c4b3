SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff FROM games WHERE coalesce(Event <> 'Rated Correspondence game' AND NOT contains(Event, 'UltraBullet'), false)
