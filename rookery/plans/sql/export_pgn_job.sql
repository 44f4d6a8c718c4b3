SELECT GameID, Month, concat(
  '[Event "' || Event || '"]' || chr(10),
  '[UTCDate "' || UTCDate || '"]' || chr(10),
  '[TimeControl "' || TimeControl || '"]' || chr(10),
  '[Opening "' || Opening || '"]' || chr(10),
  '[ECO "' || ECO || '"]' || chr(10),
  '[Site "' || Site || '"]' || chr(10),
  '[Termination "' || Termination || '"]' || chr(10),
  '[Result "' || Result || '"]' || chr(10),
  '[White "' || White || '"]' || chr(10),
  '[WhiteTitle "' || WhiteTitle || '"]' || chr(10),
  '[WhiteElo "' || WhiteElo || '"]' || chr(10),
  '[WhiteRatingDiff "' || WhiteRatingDiff || '"]' || chr(10),
  '[Black "' || Black || '"]' || chr(10),
  '[BlackTitle "' || BlackTitle || '"]' || chr(10),
  '[BlackElo "' || BlackElo || '"]' || chr(10),
  '[BlackRatingDiff "' || BlackRatingDiff || '"]' || chr(10),
  chr(10),
  Moves || chr(10),
  CASE WHEN Moves IS NULL OR NOT regexp_matches(Moves, '(1-0|0-1|1/2-1/2|\*)$')
    THEN CASE WHEN Result IN ('1-0', '0-1', '1/2-1/2', '*') THEN Result ELSE '*' END || chr(10) END,
  chr(10)) AS pgn
FROM games
WHERE Event IS NOT NULL AND Month IS NOT NULL AND coalesce(starts_with(Moves, '1.'), true)
  AND NOT contains(concat(Event, UTCDate, TimeControl, Opening, ECO, Site, Termination, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff, Moves), chr(10))
