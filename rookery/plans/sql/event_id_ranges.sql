SELECT Event, min(NumericGameID) AS MinGameID, max(NumericGameID) AS MaxGameID FROM game_docs WHERE starts_with(_id, '2024-06-') GROUP BY Event
