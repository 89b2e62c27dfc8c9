"""Running SQL over the test tables and bringing rows to a comparable form."""

from pathlib import Path


def duck(base_dir: str):
    import duckdb
    con = duckdb.connect()
    for f in Path(base_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return None if v is None else str(v)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
