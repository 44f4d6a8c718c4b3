WITH curated_kept AS (
  SELECT * FROM games
  WHERE coalesce(contains(Moves, 'eval'), false) AND coalesce(Event <> 'Rated Correspondence game' AND NOT contains(Event, 'UltraBullet'), false) AND coalesce(Termination IN ('Normal', 'Time forfeit'), false) AND (WhiteTitle IS DISTINCT FROM 'BOT') AND (BlackTitle IS DISTINCT FROM 'BOT') AND coalesce(abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) - TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) <= 100, false) AND coalesce(abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteRatingDiff AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT)) <= 20 AND abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(BlackRatingDiff AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT)) <= 20, false) AND coalesce(TRY_CAST(list_extract(regexp_extract_all(Moves, '([0-9]+)\.(?:\.\.)? ', 1), -1) AS INTEGER), 0) >= 20
), curated_c1 AS (
  SELECT *, '{ ' || ECO || ' ' || Opening || ' } ' || Moves AS m2 FROM curated_kept
), curated_c2 AS (
  SELECT *, CASE WHEN Result = '1/2-1/2' THEN 'Draw' WHEN Result IN ('1-0', '0-1') AND Termination = 'Time forfeit' THEN CASE Result WHEN '1-0' THEN 'White' ELSE 'Black' END || ' wins on time' WHEN Result IN ('1-0', '0-1') AND Termination = 'Normal' AND m2 IS NOT NULL AND regexp_matches(m2, '#\s') THEN CASE Result WHEN '1-0' THEN 'White' ELSE 'Black' END || ' wins by checkmate' WHEN Result IN ('1-0', '0-1') AND Termination = 'Normal' AND m2 IS NOT NULL THEN CASE Result WHEN '1-0' THEN 'White' ELSE 'Black' END || ' wins by resignation' ELSE 'End of Game' END AS rc FROM curated_c1
), curated AS (
  SELECT GameID, UTCDate, CASE WHEN trim(regexp_replace(Event, 'http\S+|game|tournament|Rated|swiss', '', 'g')) = 'Standard' THEN 'Rapid' ELSE trim(regexp_replace(Event, 'http\S+|game|tournament|Rated|swiss', '', 'g')) END AS Event, TimeControl, Opening, ECO, Site, Termination,
         m2 || ' { ' || rc || ' }' AS Moves, Result, White, WhiteTitle,
         TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS WhiteElo, TRY_CAST(NULLIF(regexp_extract(CAST(WhiteRatingDiff AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS WhiteRatingDiff, Black, BlackTitle,
         TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BlackElo, TRY_CAST(NULLIF(regexp_extract(CAST(BlackRatingDiff AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BlackRatingDiff,
         CAST(abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) - TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) AS INTEGER) AS EloDiff, coalesce(TRY_CAST(list_extract(regexp_extract_all(Moves, '([0-9]+)\.(?:\.\.)? ', 1), -1) AS INTEGER), 0) AS NumberOfMoves, CAST(CASE WHEN CAST(floor((CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) + TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) / 600.0) * 300 AS BIGINT) <= 300 THEN 0 WHEN CAST(floor((CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) + TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) / 600.0) * 300 AS BIGINT) > 3000 THEN 3000 ELSE CAST(floor((CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) + TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) / 600.0) * 300 AS BIGINT) END AS INTEGER) AS EloRange,
         rc AS ResultComment, Month
  FROM curated_c2
)
SELECT GameID, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff, EloDiff, NumberOfMoves, EloRange, ResultComment, Month FROM curated
