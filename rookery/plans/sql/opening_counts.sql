SELECT Opening, CAST(count(*) AS BIGINT) AS game_count FROM games GROUP BY Opening
