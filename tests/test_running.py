"""The bucketed running total against a brute-force running sum, and the cut's edge cases."""

from __future__ import annotations

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from adpulse.operators.running import running_totals

SCHEMA = "grp string, ad_id bigint, revenue decimal(38,8), budget decimal(18,4)"


def _rows(seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        grp = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        rev = Decimal(rnd.choice([0, 0, 5, 10, 10, rnd.randint(-20, 300)])) / 4
        rows.append((grp, rnd.randint(1, 60), rev, Decimal(rnd.randint(0, 50))))
    rows += [("hot", 5, Decimal("10"), Decimal("1"))] * 30   # a group of exact copies
    rows.append((None, 1, Decimal("3"), Decimal("1")))       # a NULL group key
    return rows


def _brute(rows, grouped: bool):
    out = {}
    keyf = (lambda r: r[0]) if grouped else (lambda r: "")
    groups = {}
    for r in rows:
        groups.setdefault(keyf(r), []).append(r)
    for g, rs in groups.items():
        rs = sorted(rs, key=lambda r: (-r[2], r[1]))
        acc = Decimal(0)
        for pos, r in enumerate(rs, 1):
            acc += r[2]
            out.setdefault((g, r[1], r[2]), []).append((pos, acc))
    return out


def _check(spark, grouped: bool, rows_per_bucket: int):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    order = [F.col("revenue").desc(), F.col("ad_id").asc()]
    got = running_totals(df, {"running": "revenue", "position": F.lit(1).cast("long")}, order,
                         ["grp"] if grouped else None, rows_per_bucket=rows_per_bucket).collect()
    want = _brute(rows, grouped)
    seen = {}
    for r in got:
        key = ((r["grp"] if grouped else ""), r["ad_id"], r["revenue"])
        seen.setdefault(key, []).append((r["position"], r["running"]))
    assert len(got) == len(rows)
    for key, vals in want.items():
        assert sorted(seen[key]) == sorted(vals), key


def test_direct_path_matches_brute_force(spark):
    _check(spark, grouped=False, rows_per_bucket=10_000)
    _check(spark, grouped=True, rows_per_bucket=10_000)


def test_bucketed_path_matches_brute_force(spark):
    _check(spark, grouped=False, rows_per_bucket=37)
    _check(spark, grouped=True, rows_per_bucket=37)


row_strategy = st.tuples(st.sampled_from(["a", "b", None]), st.integers(1, 8),
                         st.integers(-5, 12).map(lambda v: Decimal(v) / 2), st.just(Decimal(1)))


@settings(max_examples=12, deadline=None)
@given(st.lists(row_strategy, min_size=1, max_size=60), st.booleans(), st.integers(2, 25))
def test_running_totals_property(spark, rows, grouped, rows_per_bucket):
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.col("revenue").desc(), F.col("ad_id").asc()]
    got = running_totals(df, {"running": "revenue", "position": F.lit(1).cast("long")}, order,
                         ["grp"] if grouped else None, rows_per_bucket=rows_per_bucket).collect()
    want = _brute(rows, grouped)
    seen = {}
    for r in got:
        key = ((r["grp"] if grouped else ""), r["ad_id"], r["revenue"])
        seen.setdefault(key, []).append((r["position"], r["running"]))
    assert len(got) == len(rows)
    assert {k: sorted(v) for k, v in seen.items()} == {k: sorted(v) for k, v in want.items()}


def test_null_values_count_as_zero(spark):
    rows = [("g", i, None if i % 3 == 0 else Decimal(i), Decimal(1)) for i in range(1, 30)]
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.col("ad_id").asc()]
    direct = running_totals(df, {"running": "revenue"}, order, rows_per_bucket=1000)
    bucketed = running_totals(df, {"running": "revenue"}, order, rows_per_bucket=4)
    a = sorted((r["ad_id"], r["running"]) for r in direct.collect())
    b = sorted((r["ad_id"], r["running"]) for r in bucketed.collect())
    assert a == b and a[0] == (1, Decimal(1)) and a[2][1] == Decimal(3)
