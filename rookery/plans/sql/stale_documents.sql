SELECT _id, NumericGameID, Updated FROM game_docs WHERE starts_with(_id, '2024-06-') AND _id NOT IN (SELECT _id FROM doc_updates)
