import datetime
import decimal

import duckdb


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("tracks", "page_views", "device_lookup", "trigger_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, sorted((tuple(normalise(v) for v in r) for r in cur.fetchall()), key=repr)
