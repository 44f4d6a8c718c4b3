SELECT Event, EloRange, CAST(count(*) AS BIGINT) AS count FROM game_docs WHERE starts_with(_id, '2024-06-') GROUP BY Event, EloRange
