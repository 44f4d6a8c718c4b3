SELECT Event, list({'Month': Month, 'Range': {'Min': MinGameID, 'Max': MaxGameID}} ORDER BY Month, MinGameID, MaxGameID) AS GameIDs, Event AS ID FROM (SELECT * FROM month_keys) GROUP BY Event
