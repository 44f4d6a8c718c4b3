SELECT Event, CAST(count(*) AS BIGINT) AS games,
       count(*) FILTER (WHERE Result = '1-0') / count(*)::DOUBLE AS white_share,
       count(*) FILTER (WHERE Result = '1/2-1/2') / count(*)::DOUBLE AS draw_share,
       count(*) FILTER (WHERE Result = '0-1') / count(*)::DOUBLE AS black_share
FROM (SELECT CASE WHEN trim(regexp_replace(Event, 'http\S+|game|tournament|Rated|swiss', '', 'g')) = 'Standard' THEN 'Rapid'
                  ELSE trim(regexp_replace(Event, 'http\S+|game|tournament|Rated|swiss', '', 'g')) END AS Event, Result
      FROM games)
GROUP BY Event
