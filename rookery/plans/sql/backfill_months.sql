SELECT Event, list({'Month': Month, 'Range': {'Min': MinGameID, 'Max': MaxGameID}} ORDER BY Month, MinGameID, MaxGameID) AS GameIDs, Event AS ID FROM (SELECT Event, MinGameID, MaxGameID, Month, KeyID FROM month_keys WHERE Month NOT IN (SELECT DISTINCT substr(_id, 1, 7) FROM game_docs) UNION ALL SELECT Event, min(NumericGameID), max(NumericGameID), substr(_id, 1, 7), substr(_id, 1, 7) || '-' || Event FROM game_docs GROUP BY substr(_id, 1, 7), Event) GROUP BY Event
