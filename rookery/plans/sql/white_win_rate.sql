SELECT avg(CASE WHEN Result = '1-0' THEN 1.0 ELSE 0.0 END)::DOUBLE AS white_win_rate FROM games
