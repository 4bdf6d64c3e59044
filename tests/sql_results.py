"""Running reference SQL with DuckDB and comparing rows."""
import os

import duckdb


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.sql(sql).fetchall()


def canon(rows, places=6):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, places)
            elif hasattr(v, "asDict"):
                v = tuple(sorted(v.asDict().items()))
            elif isinstance(v, list):
                v = tuple(round(x, places) if isinstance(x, float) else x for x in v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
