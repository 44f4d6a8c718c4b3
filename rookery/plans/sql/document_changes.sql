WITH compared AS (
  SELECT u._id, d._id IS NOT NULL AS held, list_filter([
    CASE WHEN u.GameID IS DISTINCT FROM d.GameID THEN 'GameID' END,
    CASE WHEN u.NumericGameID IS DISTINCT FROM d.NumericGameID THEN 'NumericGameID' END,
    CASE WHEN u.UTCDate IS DISTINCT FROM d.UTCDate THEN 'UTCDate' END,
    CASE WHEN u.Event IS DISTINCT FROM d.Event THEN 'Event' END,
    CASE WHEN u.TimeControl IS DISTINCT FROM d.TimeControl THEN 'TimeControl' END,
    CASE WHEN u.Opening IS DISTINCT FROM d.Opening THEN 'Opening' END,
    CASE WHEN u.ECO IS DISTINCT FROM d.ECO THEN 'ECO' END,
    CASE WHEN u.Site IS DISTINCT FROM d.Site THEN 'Site' END,
    CASE WHEN u.Termination IS DISTINCT FROM d.Termination THEN 'Termination' END,
    CASE WHEN u.Moves IS DISTINCT FROM d.Moves THEN 'Moves' END,
    CASE WHEN u.Result IS DISTINCT FROM d.Result THEN 'Result' END,
    CASE WHEN u.White IS DISTINCT FROM d.White THEN 'White' END,
    CASE WHEN u.WhiteTitle IS DISTINCT FROM d.WhiteTitle THEN 'WhiteTitle' END,
    CASE WHEN u.WhiteElo IS DISTINCT FROM d.WhiteElo THEN 'WhiteElo' END,
    CASE WHEN u.WhiteRatingDiff IS DISTINCT FROM d.WhiteRatingDiff THEN 'WhiteRatingDiff' END,
    CASE WHEN u.Black IS DISTINCT FROM d.Black THEN 'Black' END,
    CASE WHEN u.BlackTitle IS DISTINCT FROM d.BlackTitle THEN 'BlackTitle' END,
    CASE WHEN u.BlackElo IS DISTINCT FROM d.BlackElo THEN 'BlackElo' END,
    CASE WHEN u.BlackRatingDiff IS DISTINCT FROM d.BlackRatingDiff THEN 'BlackRatingDiff' END,
    CASE WHEN u.EloDiff IS DISTINCT FROM d.EloDiff THEN 'EloDiff' END,
    CASE WHEN u.NumberOfMoves IS DISTINCT FROM d.NumberOfMoves THEN 'NumberOfMoves' END,
    CASE WHEN u.EloRange IS DISTINCT FROM d.EloRange THEN 'EloRange' END,
    CASE WHEN u.ResultComment IS DISTINCT FROM d.ResultComment THEN 'ResultComment' END
  ], lambda x: x IS NOT NULL) AS differing
  FROM (SELECT DISTINCT * FROM doc_updates) u LEFT JOIN game_docs d USING (_id)
)
SELECT _id, CASE WHEN NOT held THEN 'new' WHEN len(differing) > 0 THEN 'changed' ELSE 'same' END AS change,
  CASE WHEN held THEN differing ELSE [] END AS fields
FROM compared
