"""Small builders for hand-written retail tables."""

import datetime as dt
from decimal import Decimal

from shoplens.sources.tables import SCHEMAS


def table(spark, name, rows):
    schema = SCHEMAS[name]
    fixed = []
    for r in rows:
        full = dict.fromkeys([f.name for f in schema.fields])
        full.update(r)
        for k, v in list(full.items()):
            if isinstance(v, float) and k in ("unit_price", "wholesale_cost", "total"):
                full[k] = Decimal(str(v))
        fixed.append(tuple(full[f.name] for f in schema.fields))
    return spark.createDataFrame(fixed, schema)


def ts(text):
    return dt.datetime.fromisoformat(text)


def d(text):
    return dt.date.fromisoformat(text)


def rows(df, *cols):
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=str)


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
