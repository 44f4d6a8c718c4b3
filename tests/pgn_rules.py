"""A plain single-process reading of the parsing rules, line by line, used
only to check the Spark parser on small inputs."""
import re

import pandas as pd

from rookery.schemas import GAME_FIELDS as FIELDS

SHARD = re.compile(r"^((?:.*/)?games-[0-9]{4}-[0-9]{2}-p[0-9]+)-([0-9]+)\.pgn$")
TAG = re.compile(r'^\[\w+ "', re.ASCII)
RESULTS = ("1-0", "0-1", "1/2-1/2", "*")
def key(line):
    if line.startswith("1."): return "Moves"
    m = re.search(r"\[(\S*)\s", line, re.ASCII); return m.group(1) if m else ""
def field(line):
    """Which game field a line states: only movetext gives Moves, only a tag line any other."""
    if line.startswith("1."): return "Moves"
    return key(line) if TAG.match(line) and key(line) != "Moves" else ""
def value(line):
    if line.startswith("1."): return line
    m = re.search(r'"(.*)"', line, re.S); return m.group(1) if m else ""
def archives(df):
    df = df.drop_duplicates(["path","pos"]).copy()
    def arch(p):
        m = SHARD.match(p); return (m.group(1)+".pgn", int(m.group(2))) if m else (p, 0)
    a = df.path.map(arch); df["archive"] = [x[0] for x in a]; df["shard"] = [x[1] for x in a]
    first = df.sort_values(["shard","path"]).groupby("archive").path.first()
    df["first"] = df.archive.map(first)
    return df.sort_values(["first","archive","shard","pos"])
def parse(df):
    out = []
    for arch, g in archives(df).groupby("archive", sort=False):
        cur = None
        for r in g.itertuples():
            if r.line.startswith("[Event "):
                if cur: out.append(cur)
                cur = {"path": r.path, "pos": r.pos, "lines": []}
            if cur is not None: cur["lines"].append(r.line)
        if cur: out.append(cur)
    rows = []
    for c in out:
        complete = any((not TAG.match(l)) and l.endswith(RESULTS) for l in c["lines"])
        if not complete: continue
        row = {"path": c["path"], "pos": c["pos"]}
        for f in FIELDS:
            row[f] = None
        for l in c["lines"]:
            k = field(l)
            if k in FIELDS and row[k] is None: row[k] = value(l)
        rows.append(row)
    return pd.DataFrame(rows)


def records(df):
    """(archive, path, pos, lines) of every record, archives in order."""
    out = []
    for arch, g in archives(df).groupby("archive", sort=False):
        cur = None
        for r in g.itertuples():
            if r.line.startswith("[Event "):
                if cur:
                    out.append(cur)
                cur = {"archive": arch, "path": r.path, "pos": r.pos, "lines": []}
            if cur is not None:
                cur["lines"].append(r.line)
        if cur:
            out.append(cur)
    return out


def running_ids(df):
    """(path, pos) -> running count of lines whose key is exactly Event."""
    ids, n = {}, 0
    ordered = archives(df)
    order = ordered.groupby("archive", sort=False)
    for _, g in order:
        for r in g.itertuples():
            if key(r.line) == "Event":
                n += 1
            ids[(r.path, r.pos)] = n
    return ids
