WITH lines_d AS (
  SELECT path, pos, any_value(line) AS line FROM pgn_lines WHERE regexp_extract(path, '([^/]+)/[^/]*$', 1) = '2024-06' GROUP BY path, pos
), lines_a AS (
  SELECT *,
    CASE WHEN regexp_matches(path, '^((?:.*/)?games-[0-9]{4}-[0-9]{2}-p[0-9]+)-([0-9]+)\.pgn$') THEN regexp_replace(path, '^((?:.*/)?games-[0-9]{4}-[0-9]{2}-p[0-9]+)-([0-9]+)\.pgn$', '\1.pgn') ELSE path END AS archive,
    CASE WHEN regexp_matches(path, '^((?:.*/)?games-[0-9]{4}-[0-9]{2}-p[0-9]+)-([0-9]+)\.pgn$') THEN CAST(regexp_extract(path, '^((?:.*/)?games-[0-9]{4}-[0-9]{2}-p[0-9]+)-([0-9]+)\.pgn$', 2) AS INTEGER) ELSE 0 END AS shard,
    starts_with(line, '[Event ') AS opens
  FROM lines_d
), archives AS (
  SELECT archive, arg_min(path, shard) AS first_path FROM lines_a GROUP BY archive
), lines_o AS (
  SELECT l.*, a.first_path FROM lines_a l JOIN archives a USING (archive)
), lines_g AS (
  SELECT *,
    last_value(CASE WHEN opens THEN path END IGNORE NULLS) OVER w AS rec_path,
    last_value(CASE WHEN opens THEN pos END IGNORE NULLS) OVER w AS rec_pos
  FROM lines_o
  WINDOW w AS (PARTITION BY archive ORDER BY shard, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), numbered AS (
  SELECT path AS rec_path, pos AS rec_pos,
    row_number() OVER (ORDER BY first_path, archive, shard, pos) AS GameID
  FROM lines_o WHERE opens
), lines_k AS (
  SELECT *,
    CASE WHEN starts_with(line, '1.') THEN 'Moves' WHEN starts_with(line, '[Moves ') THEN '' ELSE regexp_extract(line, '^\[(\w+) "', 1) END AS k,
    CASE WHEN starts_with(line, '1.') THEN line ELSE regexp_extract(line, '(?s)"(.*)"', 1) END AS v,
    CAST(shard AS BIGINT) * 1099511627776 + pos AS seq
  FROM lines_g WHERE rec_path IS NOT NULL
), parsed_all AS (
  SELECT rec_path AS path, rec_pos AS pos, regexp_extract(rec_path, '([^/]+)/[^/]*$', 1) AS Month,
    arg_min(v, seq) FILTER (WHERE k = 'UTCDate') AS "UTCDate",
    arg_min(v, seq) FILTER (WHERE k = 'Event') AS "Event",
    arg_min(v, seq) FILTER (WHERE k = 'TimeControl') AS "TimeControl",
    arg_min(v, seq) FILTER (WHERE k = 'Opening') AS "Opening",
    arg_min(v, seq) FILTER (WHERE k = 'ECO') AS "ECO",
    arg_min(v, seq) FILTER (WHERE k = 'Site') AS "Site",
    arg_min(v, seq) FILTER (WHERE k = 'Termination') AS "Termination",
    arg_min(v, seq) FILTER (WHERE k = 'Moves') AS "Moves",
    arg_min(v, seq) FILTER (WHERE k = 'Result') AS "Result",
    arg_min(v, seq) FILTER (WHERE k = 'White') AS "White",
    arg_min(v, seq) FILTER (WHERE k = 'WhiteTitle') AS "WhiteTitle",
    arg_min(v, seq) FILTER (WHERE k = 'WhiteElo') AS "WhiteElo",
    arg_min(v, seq) FILTER (WHERE k = 'WhiteRatingDiff') AS "WhiteRatingDiff",
    arg_min(v, seq) FILTER (WHERE k = 'Black') AS "Black",
    arg_min(v, seq) FILTER (WHERE k = 'BlackTitle') AS "BlackTitle",
    arg_min(v, seq) FILTER (WHERE k = 'BlackElo') AS "BlackElo",
    arg_min(v, seq) FILTER (WHERE k = 'BlackRatingDiff') AS "BlackRatingDiff",
    bool_or(NOT regexp_matches(line, '^\[\w+ "') AND regexp_matches(line, '(1-0|0-1|1/2-1/2|\*)$')) AS complete
  FROM lines_k GROUP BY rec_path, rec_pos
), parsed AS (
  SELECT p.path, p.pos, p.Month, CAST(n.GameID AS BIGINT) AS GameID, "UTCDate", "Event", "TimeControl", "Opening", "ECO", "Site", "Termination", "Moves", "Result", "White", "WhiteTitle", "WhiteElo", "WhiteRatingDiff", "Black", "BlackTitle", "BlackElo", "BlackRatingDiff"
  FROM parsed_all p JOIN numbered n ON p.path = n.rec_path AND p.pos = n.rec_pos WHERE p.complete
)
SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff FROM games UNION ALL SELECT GameID, Month, UTCDate, Event, TimeControl, Opening, ECO, Site, Termination, Moves, Result, White, WhiteTitle, WhiteElo, WhiteRatingDiff, Black, BlackTitle, BlackElo, BlackRatingDiff FROM parsed
