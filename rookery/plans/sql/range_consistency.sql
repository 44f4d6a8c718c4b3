WITH o AS (SELECT *, lag(MaxGameID) OVER w AS prev_max, row_number() OVER w AS rn FROM month_keys WINDOW w AS (PARTITION BY Month ORDER BY MinGameID, MaxGameID, Event))
SELECT Month, Event, 'order' AS fault FROM o WHERE MinGameID > MaxGameID
UNION ALL SELECT Month, Event, 'start' FROM o WHERE rn = 1 AND MinGameID <> 1
UNION ALL SELECT Month, Event, 'gap' FROM o WHERE rn > 1 AND MinGameID > prev_max + 1
UNION ALL SELECT Month, Event, 'overlap' FROM o WHERE rn > 1 AND MinGameID <= prev_max
UNION ALL SELECT Month, Event, 'key' FROM o WHERE KeyID IS DISTINCT FROM Month || '-' || Event
