SELECT Month, 0 AS step, 'all' AS stage, CAST(count(*) FILTER (WHERE TRUE) AS BIGINT) AS games FROM games GROUP BY Month
UNION ALL
SELECT Month, 1 AS step, 'eval' AS stage, CAST(count(*) FILTER (WHERE coalesce(contains(Moves, 'eval'), false)) AS BIGINT) AS games FROM games GROUP BY Month
UNION ALL
SELECT Month, 2 AS step, 'event_type' AS stage, CAST(count(*) FILTER (WHERE coalesce(contains(Moves, 'eval'), false) AND coalesce(Event <> 'Rated Correspondence game' AND NOT contains(Event, 'UltraBullet'), false)) AS BIGINT) AS games FROM games GROUP BY Month
UNION ALL
SELECT Month, 3 AS step, 'termination' AS stage, CAST(count(*) FILTER (WHERE coalesce(contains(Moves, 'eval'), false) AND coalesce(Event <> 'Rated Correspondence game' AND NOT contains(Event, 'UltraBullet'), false) AND coalesce(Termination IN ('Normal', 'Time forfeit'), false)) AS BIGINT) AS games FROM games GROUP BY Month
UNION ALL
SELECT Month, 4 AS step, 'bots' AS stage, CAST(count(*) FILTER (WHERE coalesce(contains(Moves, 'eval'), false) AND coalesce(Event <> 'Rated Correspondence game' AND NOT contains(Event, 'UltraBullet'), false) AND coalesce(Termination IN ('Normal', 'Time forfeit'), false) AND (WhiteTitle IS DISTINCT FROM 'BOT') AND (BlackTitle IS DISTINCT FROM 'BOT')) AS BIGINT) AS games FROM games GROUP BY Month
UNION ALL
SELECT Month, 5 AS step, 'rating_gap' AS stage, CAST(count(*) FILTER (WHERE coalesce(contains(Moves, 'eval'), false) AND coalesce(Event <> 'Rated Correspondence game' AND NOT contains(Event, 'UltraBullet'), false) AND coalesce(Termination IN ('Normal', 'Time forfeit'), false) AND (WhiteTitle IS DISTINCT FROM 'BOT') AND (BlackTitle IS DISTINCT FROM 'BOT') AND coalesce(abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) - TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) <= 100, false)) AS BIGINT) AS games FROM games GROUP BY Month
UNION ALL
SELECT Month, 6 AS step, 'rating_swing' AS stage, CAST(count(*) FILTER (WHERE coalesce(contains(Moves, 'eval'), false) AND coalesce(Event <> 'Rated Correspondence game' AND NOT contains(Event, 'UltraBullet'), false) AND coalesce(Termination IN ('Normal', 'Time forfeit'), false) AND (WhiteTitle IS DISTINCT FROM 'BOT') AND (BlackTitle IS DISTINCT FROM 'BOT') AND coalesce(abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) - TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) <= 100, false) AND coalesce(abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteRatingDiff AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT)) <= 20 AND abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(BlackRatingDiff AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT)) <= 20, false)) AS BIGINT) AS games FROM games GROUP BY Month
UNION ALL
SELECT Month, 7 AS step, 'min_moves' AS stage, CAST(count(*) FILTER (WHERE coalesce(contains(Moves, 'eval'), false) AND coalesce(Event <> 'Rated Correspondence game' AND NOT contains(Event, 'UltraBullet'), false) AND coalesce(Termination IN ('Normal', 'Time forfeit'), false) AND (WhiteTitle IS DISTINCT FROM 'BOT') AND (BlackTitle IS DISTINCT FROM 'BOT') AND coalesce(abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) - TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) <= 100, false) AND coalesce(abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteRatingDiff AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT)) <= 20 AND abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(BlackRatingDiff AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT)) <= 20, false) AND coalesce(TRY_CAST(list_extract(regexp_extract_all(Moves, '([0-9]+)\.(?:\.\.)? ', 1), -1) AS INTEGER), 0) >= 20) AS BIGINT) AS games FROM games GROUP BY Month
