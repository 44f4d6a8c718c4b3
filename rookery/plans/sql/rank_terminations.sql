SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Termination ASC NULLS LAST) AS INTEGER) AS rank, Termination, CAST(count(*) AS BIGINT) AS count FROM games GROUP BY Termination
