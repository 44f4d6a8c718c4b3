SELECT Termination, CAST(count(*) AS BIGINT) AS count FROM games GROUP BY Termination
