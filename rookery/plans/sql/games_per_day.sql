SELECT Month, UTCDate, CAST(count(*) AS BIGINT) AS games FROM games GROUP BY Month, UTCDate
