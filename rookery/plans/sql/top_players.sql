WITH sides AS (SELECT White AS player, 1 AS w, 0 AS b FROM games UNION ALL SELECT Black, 0, 1 FROM games), c AS (SELECT player, CAST(sum(w) AS BIGINT) AS as_white, CAST(sum(b) AS BIGINT) AS as_black FROM sides WHERE player IS NOT NULL GROUP BY player) SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY as_white + as_black DESC, player ASC) AS INTEGER) AS rank, player, as_white + as_black AS games, as_white, as_black FROM c) WHERE rank <= 20
