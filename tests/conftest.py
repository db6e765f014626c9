import datetime as dt
import decimal
import math
import os
import sys
from collections import Counter
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(sf: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from stagecraft.session import build_session
    s = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4",
                                        "spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def write_files(root: Path, files: dict[str, list[str]]) -> str:
    """Create text files under ``root``: name -> lines (each ends with a newline)."""
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode("utf-8"))
    return str(root)


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)) or (isinstance(v, float) and math.isfinite(v)):
        d = decimal.Decimal(str(v)) if isinstance(v, float) else decimal.Decimal(v)
        if d == d.to_integral_value():
            return ("n", str(d.to_integral_value()))
        return ("n", f"{float(d):.9g}")
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(sql: str, tables_dir: str):
    import duckdb
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.sql(sql).fetchall()


def assert_same_rows(got, want):
    g, w = as_bag(got), as_bag(want)
    missing, extra = w - g, g - w
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
