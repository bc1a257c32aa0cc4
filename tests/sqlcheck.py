"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

import glob
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_frame(df):
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols).toPandas()


def duck_frame(con, sql, schema):
    sel = []
    for f in schema.fields:
        q = f'"{f.name}"'
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            sel.append(f"epoch_us({q}) AS {q}")
        elif isinstance(f.dataType, T.DateType):
            sel.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            sel.append(q)
    return con.execute(f"SELECT {', '.join(sel)} FROM ({sql})").df()


def _canon(frame, floats):
    frame = frame.copy()
    for c in floats:
        frame[f"_r_{c}"] = frame[c].astype(float).round(6)
    keys = [c for c in frame.columns if c not in floats]
    frame = frame.astype({c: object for c in keys if not c.startswith("_r_")})
    frame = frame.sort_values(keys, key=lambda s: s.map(repr)).reset_index(drop=True)
    return frame[[c for c in frame.columns if not c.startswith("_r_")]]


def assert_same(df, con, sql):
    schema = df.schema
    got = spark_frame(df)
    exp = duck_frame(con, sql, schema)
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp), f"{len(got)} rows, reference has {len(exp)}"
    floats = [f.name for f in schema.fields
              if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    g, e = _canon(got, floats), _canon(exp, floats)
    for c in got.columns:
        if c in floats:
            a, b = g[c].astype(float).to_numpy(), e[c].astype(float).to_numpy()
            ok = np.isclose(a, b, rtol=1e-9, atol=1e-6) | (np.isnan(a) & np.isnan(b))
            assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}"
        else:
            a = [None if (v is None or (isinstance(v, float) and np.isnan(v))) else
                 (int(v) if isinstance(v, (np.integer,)) else v) for v in g[c]]
            b = [None if (v is None or (isinstance(v, float) and np.isnan(v))) else
                 (int(v) if isinstance(v, (np.integer,)) else v) for v in e[c]]
            bad = [i for i, (x, y) in enumerate(zip(a, b)) if x != y and not (
                pd.isna(x) and pd.isna(y))]
            assert not bad, f"column {c} differs, first rows {[(a[i], b[i]) for i in bad[:3]]}"
