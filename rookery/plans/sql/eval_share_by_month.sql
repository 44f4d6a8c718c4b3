SELECT Month, CAST(count(*) AS BIGINT) AS games, CAST(count(*) FILTER (WHERE coalesce(contains(Moves, 'eval'), false)) AS BIGINT) AS with_eval, count(*) FILTER (WHERE coalesce(contains(Moves, 'eval'), false)) / count(*)::DOUBLE AS eval_share FROM games GROUP BY Month
