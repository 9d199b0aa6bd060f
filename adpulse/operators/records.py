"""Incoming records whose fields may be left out, typed to a declared table.

A record is a map from field name to text. A field that is left out takes its default; one that
is there but NULL was meant to be NULL, which the tables' rules forbid. The two look alike once
records are columns, so they are told apart here, record by record.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.operators.tables import CLOCK_COLUMN, ZERO_DEFAULTS
from adpulse.schemas import TABLES

NULL_VALUE = "null_value"
MISSING_VALUE = "missing_value"
UNREADABLE_VALUE = "unreadable_value"


def typed_records(records: DataFrame, table: str, record: str = "record", now: Column | None = None) -> DataFrame:
    """The columns of ``table`` from each record, with ``record`` itself and ``reason``.

    reason names the first rule that the record breaks, NULL if none: a field is NULL, one without a
    default is left out, or its text doesn't read as its type. Text fields stay exactly as received and
    fields that the table lacks are ignored. ``now`` is the clock that fills in created_at.
    """
    clock = now if now is not None else F.current_timestamp()
    fields = TABLES[table].fields
    # Looked up once per record; the rules read the results several times.
    records = records.select(record, *[F.try_element_at(record, F.lit(f.name)).alias(f"_text_{f.name}") for f in fields],
                             *[F.coalesce(F.map_contains_key(record, F.lit(f.name)), F.lit(False)).alias(f"_given_{f.name}") for f in fields])
    columns, nulls, missing, unreadable = [], [], [], []
    for f in fields:
        given, text = F.col(f"_given_{f.name}"), F.col(f"_text_{f.name}")
        value = text.try_cast(f.dataType)
        nulls.append(given & text.isNull())
        unreadable.append(text.isNotNull() & value.isNull())
        default = F.lit(0) if f.name in ZERO_DEFAULTS.get(table, []) else clock if f.name == CLOCK_COLUMN else None
        if default is None:
            missing.append(~given)
        else:
            value = F.when(given, value).otherwise(default.cast(f.dataType))
        columns.append(value.alias(f.name))
    broken = lambda rules: reduce(or_, rules, F.lit(False))
    reason = F.when(broken(nulls), NULL_VALUE).when(broken(missing), MISSING_VALUE).when(broken(unreadable), UNREADABLE_VALUE)
    return records.select(*columns, record, reason.alias("reason"))


def with_unknown_references(rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``reason`` set to ``unknown_<column>`` where it is NULL and no parent has the column's value."""
    for column, parent in parents.items():
        known = parent.select(column, F.lit(True).alias("_known")).distinct()
        unknown = F.when(F.col("_known").isNull(), F.lit(f"unknown_{column}"))
        rows = rows.join(known, column, "left").withColumn("reason", F.coalesce("reason", unknown)).drop("_known")
    return rows
