SELECT CAST(rank AS INTEGER) AS rank, Opening, game_count FROM (SELECT Opening, CAST(count(*) AS BIGINT) AS game_count, row_number() OVER (ORDER BY count(*) DESC, Opening ASC NULLS LAST) AS rank FROM games GROUP BY Opening) WHERE rank <= 10
