WITH d AS (
  SELECT path, pos, any_value(line) AS line FROM pgn_lines GROUP BY path, pos
), a AS (
  SELECT *, CASE WHEN regexp_matches(path, '^((?:.*/)?games-[0-9]{4}-[0-9]{2}-p[0-9]+)-([0-9]+)\.pgn$') THEN regexp_replace(path, '^((?:.*/)?games-[0-9]{4}-[0-9]{2}-p[0-9]+)-([0-9]+)\.pgn$', '\1.pgn') ELSE path END AS archive, CASE WHEN regexp_matches(path, '^((?:.*/)?games-[0-9]{4}-[0-9]{2}-p[0-9]+)-([0-9]+)\.pgn$') THEN CAST(regexp_extract(path, '^((?:.*/)?games-[0-9]{4}-[0-9]{2}-p[0-9]+)-([0-9]+)\.pgn$', 2) AS INTEGER) ELSE 0 END AS shard FROM d
), f AS (
  SELECT archive, arg_min(path, shard) AS first_path FROM a GROUP BY archive
), o AS (
  SELECT a.*, f.first_path,
    CASE WHEN starts_with(line, '1.') THEN 'Moves' ELSE regexp_extract(line, '\[(\S*)\s', 1) END AS k, CASE WHEN starts_with(line, '1.') THEN line ELSE regexp_extract(line, '(?s)"(.*)"', 1) END AS v,
    row_number() OVER (ORDER BY f.first_path, a.archive, a.shard, a.pos) AS ord
  FROM a JOIN f USING (archive)
), n AS (
  SELECT *, CAST(sum(CASE WHEN k = 'Event' THEN 1 ELSE 0 END) OVER (ORDER BY ord ROWS UNBOUNDED PRECEDING) AS BIGINT) AS GameID FROM o
)
SELECT path, pos, line, GameID FROM n
