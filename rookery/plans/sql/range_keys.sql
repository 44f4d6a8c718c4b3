SELECT Event, min(NumericGameID) AS MinGameID, max(NumericGameID) AS MaxGameID, '2024-06' AS Month, '2024-06-' || Event AS KeyID FROM game_docs WHERE starts_with(_id, '2024-06-') GROUP BY Event
