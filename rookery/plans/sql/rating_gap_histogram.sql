SELECT bucket, CAST(count(*) AS BIGINT) AS games FROM (SELECT CAST(floor(abs(CAST(TRY_CAST(NULLIF(regexp_extract(CAST(WhiteElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS BIGINT) - TRY_CAST(NULLIF(regexp_extract(CAST(BlackElo AS VARCHAR), '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER)) / 50.0) * 50 AS INTEGER) AS bucket FROM games) WHERE bucket IS NOT NULL GROUP BY bucket
