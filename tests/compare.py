"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets.  Timestamps are compared as epoch
microseconds, binary as hex, and floating-point values with a relative
tolerance, so neither engine's time zone nor its number printing matters.
"""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("ticks", "topic_records", "feed_frames", "instruments", "relay_copies")


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(cols).collect()]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    exprs = []
    for name, typ in zip(rel.columns, rel.types):
        q = f'"{name}"'
        s = str(typ).upper()
        if s.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif s == "BLOB":
            exprs.append(f"hex({q}) AS {q}")
        elif s == "DATE":
            exprs.append(f"(({q}) - DATE '1970-01-01') AS {q}")
        else:
            exprs.append(q)
    con.execute(f"CREATE TEMP VIEW _result AS {sql}")
    out = con.execute(f"SELECT {', '.join(exprs)} FROM _result").fetchall()
    return list(rel.columns), out


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) and math.isnan(fb):
            return True
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if not all(_same(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
