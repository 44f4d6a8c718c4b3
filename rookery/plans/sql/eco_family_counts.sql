SELECT Month,
       CASE WHEN ECO IS NULL THEN NULL WHEN substr(ECO, 1, 1) IN ('A', 'B', 'C', 'D', 'E') THEN substr(ECO, 1, 1) ELSE '?' END AS family,
       CAST(count(*) AS BIGINT) AS games
FROM games
GROUP BY 1, 2
