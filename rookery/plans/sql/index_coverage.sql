WITH numbers AS (
  SELECT KeyID, Event, Month, unnest(range(MinGameID, greatest(MaxGameID, MinGameID - 1) + 1)) AS n FROM month_keys
), found AS (
  SELECT k.KeyID, count(d._id) FILTER (WHERE d.Event = k.Event) AS documents, count(d._id) AS every, count(*) AS size
  FROM numbers k LEFT JOIN game_docs d ON d._id = k.Month || '-' || k.n GROUP BY k.KeyID
)
SELECT KeyID, Event, Month, coalesce(documents, 0) AS documents, coalesce(every - documents, 0) AS other_event,
  coalesce(size - every, 0) AS missing
FROM month_keys LEFT JOIN found USING (KeyID)
