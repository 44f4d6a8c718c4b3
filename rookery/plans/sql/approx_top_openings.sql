WITH c AS (SELECT Opening, CAST(count(*) AS BIGINT) AS game_count FROM games GROUP BY Opening) SELECT Opening, game_count FROM c WHERE game_count >= 0.01 * (SELECT sum(game_count) FROM c)
