SELECT _id, GameID, NumericGameID, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff, EloDiff, NumberOfMoves, EloRange, ResultComment, Updated FROM game_docs WHERE _id NOT IN (SELECT _id FROM doc_updates) UNION ALL SELECT DISTINCT _id, GameID, NumericGameID, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff, EloDiff, NumberOfMoves, EloRange, ResultComment, '30-06-2024 22:00:00' AS Updated FROM doc_updates
