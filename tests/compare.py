"""Row normalisation so Spark and DuckDB results compare exactly."""

import datetime as dt
from decimal import Decimal

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def norm_value(v):
    if isinstance(v, Decimal):
        return int(v)
    if isinstance(v, float):
        return round(v + 1e-9, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def spark_rows(df):
    """Collect with timestamps as UTC epoch microseconds, independent of the local zone."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted((tuple(norm_value(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(norm_value(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def duck_for(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("ratings", "viewers", "videos", "rating_files", "rating_lines", "user_links"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
