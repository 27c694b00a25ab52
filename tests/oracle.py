"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "business_dump", "review_archive", "review_dates", "comment_stream", "stop_words", "stem_rule_lines",
    "emoticon_lines", "foreign_lexicon_lines", "translation_lines",
)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def normalised(rows, cols):
    return sorted((tuple(_norm(r[c] if hasattr(r, "asDict") else r[i]) for i, c in enumerate(cols)) for r in rows),
                  key=repr)


def compare(df, folder: str, sql: str) -> list[str]:
    """Differences between a DataFrame and a statement (empty when they agree)."""
    cols, expected = duckdb_rows(folder, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = normalised(df.collect(), cols)
    want = normalised(expected, cols)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    gs, ws = set(got), set(want)
    for r in list(gs - ws)[:3]:
        problems.append(f"only in spark: {r!r:.400}")
    for r in list(ws - gs)[:3]:
        problems.append(f"only in duckdb: {r!r:.400}")
    return problems
