SELECT _id, '30-06-2024 22:00:00' AS Updated FROM game_docs
