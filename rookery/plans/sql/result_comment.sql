SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves || ' { ' || rc || ' }' AS Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff, rc AS ResultComment FROM (SELECT *, CASE WHEN Result = '1/2-1/2' THEN 'Draw' WHEN Result IN ('1-0', '0-1') AND Termination = 'Time forfeit' THEN CASE Result WHEN '1-0' THEN 'White' ELSE 'Black' END || ' wins on time' WHEN Result IN ('1-0', '0-1') AND Termination = 'Normal' AND Moves IS NOT NULL AND regexp_matches(Moves, '#\s') THEN CASE Result WHEN '1-0' THEN 'White' ELSE 'Black' END || ' wins by checkmate' WHEN Result IN ('1-0', '0-1') AND Termination = 'Normal' AND Moves IS NOT NULL THEN CASE Result WHEN '1-0' THEN 'White' ELSE 'Black' END || ' wins by resignation' ELSE 'End of Game' END AS rc FROM games)
