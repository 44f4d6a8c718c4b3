SELECT Opening, CAST(count(*) AS BIGINT) AS games, CAST(count(*) FILTER (WHERE Result = '1-0') AS BIGINT) AS white_wins, CAST(count(*) FILTER (WHERE Result = '1/2-1/2') AS BIGINT) AS draws, CAST(count(*) FILTER (WHERE Result = '0-1') AS BIGINT) AS black_wins, (count(*) FILTER (WHERE Result = '1-0') + count(*) FILTER (WHERE Result = '1/2-1/2') / 2.0) / count(*) AS white_score FROM games GROUP BY Opening
