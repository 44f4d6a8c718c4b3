SELECT _id, NumericGameID, '2024-06-' || CAST(NumericGameID AS VARCHAR) AS GameID, '2024-06-' || CAST(NumericGameID AS VARCHAR) AS ID FROM game_docs WHERE starts_with(_id, '2024-06-')
