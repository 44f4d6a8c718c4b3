SELECT Event, Termination, CAST(count(*) AS BIGINT) AS count FROM (SELECT CASE WHEN trim(regexp_replace(Event, 'http\S+|game|tournament|Rated|swiss', '', 'g')) = 'Standard' THEN 'Rapid' ELSE trim(regexp_replace(Event, 'http\S+|game|tournament|Rated|swiss', '', 'g')) END AS Event, Termination FROM games) GROUP BY Event, Termination
