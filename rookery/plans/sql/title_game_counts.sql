WITH t AS (SELECT WhiteTitle AS title, 1 AS w, 0 AS b, 1 AS g FROM games UNION ALL SELECT BlackTitle, 0, 1, CASE WHEN BlackTitle IS NOT DISTINCT FROM WhiteTitle THEN 0 ELSE 1 END FROM games) SELECT title, CAST(sum(g) AS BIGINT) AS games, CAST(sum(w) AS BIGINT) AS as_white, CAST(sum(b) AS BIGINT) AS as_black FROM t WHERE title IS NOT NULL GROUP BY title
