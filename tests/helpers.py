import datetime as dt
import math

import duckdb

#: Load dates of the small registry.
JAN, FEB = dt.date(2024, 1, 10), dt.date(2024, 2, 10)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df_rows):
    return sorted((tuple(norm(x) for x in r) for r in df_rows), key=repr)


def duck(data_dir, sql, tables=("customer_sheet", "address_sheet", "load_batches")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def same(spark_df, duck_rows):
    a = rows(spark_df.collect())
    b = rows(duck_rows)
    if a == b:
        return True, len(a), len(b), [], []
    sa, sb = set(a), set(b)
    return False, len(a), len(b), [x for x in a if x not in sb][:5], [x for x in b if x not in sa][:5]
