"""Servicing tables from a few rows given as dictionaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerloom.sources.tables import SCHEMAS, table_path


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def write_tables(spark, folder, **rows: list[dict]) -> str:
    """Write all tables to ``folder``; columns that a row doesn't name are null, numbers become decimals where needed."""
    for name, schema in SCHEMAS.items():
        data = []
        for row in rows.get(name, []):
            assert set(row) <= set(schema.names), (name, row)
            values = [row.get(f.name) for f in schema]
            data.append(tuple(Decimal(str(x)) if x is not None and f.dataType.typeName() == "decimal" else x for f, x in zip(schema, values)))
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(table_path(str(folder), name))
    return str(folder)
