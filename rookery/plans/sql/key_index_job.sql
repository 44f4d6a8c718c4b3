SELECT Event, list({'Month': Month, 'Range': {'Min': MinGameID, 'Max': MaxGameID}} ORDER BY Month, MinGameID, MaxGameID) AS GameIDs, Event AS ID FROM (SELECT Event, MinGameID, MaxGameID, Month, KeyID FROM month_keys WHERE Month <> '2024-06' UNION ALL SELECT Event, min(NumericGameID) AS MinGameID, max(NumericGameID) AS MaxGameID, '2024-06' AS Month, '2024-06-' || Event AS KeyID FROM game_docs WHERE starts_with(_id, '2024-06-') GROUP BY Event) GROUP BY Event
