SELECT GameID, Month, UTCDate, CASE WHEN trim(regexp_replace(Event, 'http\S+|game|tournament|Rated|swiss', '', 'g')) = 'Standard' THEN 'Rapid' ELSE trim(regexp_replace(Event, 'http\S+|game|tournament|Rated|swiss', '', 'g')) END AS Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff FROM games
