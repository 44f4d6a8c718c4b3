SELECT Month, Event, CAST(count(*) AS BIGINT) AS games FROM (SELECT Month, CASE WHEN trim(regexp_replace(Event, 'http\S+|game|tournament|Rated|swiss', '', 'g')) = 'Standard' THEN 'Rapid' ELSE trim(regexp_replace(Event, 'http\S+|game|tournament|Rated|swiss', '', 'g')) END AS Event FROM games) GROUP BY Month, Event
