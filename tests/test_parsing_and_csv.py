"""Text-measure parsing against a plain-Python version, and exact CSV round trips."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from adpulse.functions.parse import is_bad_text, parse_measure
from adpulse.sources.sinks import read_csv, write_csv, write_parquet

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
SPACE = " \t\n\r\f\x0b"


def python_parse(text):
    """The rule, written directly: trimmed plain decimal number, else 0."""
    if text is None:
        return Decimal(0)
    t = text.strip(SPACE)
    if not NUMBER.fullmatch(t):
        return Decimal(0)
    return Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def python_bad(text):
    return text is not None and not NUMBER.fullmatch(text.strip(SPACE))


numbers = st.builds(lambda sign, whole, frac: f"{sign}{whole}{frac}",
                    st.sampled_from(["", "+", "-"]), st.integers(0, 10**9).map(str),
                    st.one_of(st.just(""), st.integers(0, 10**6).map(lambda f: f".{f}")))
pads = st.text(alphabet=" \t", max_size=3)
junk = st.sampled_from(["", " ", "N/A", "NaN", "-", "--", "1,234.50", "12,5", ".5", "5.", "1e3", "abc", "0x10",
                        "+-1", "１２"])
texts = st.one_of(st.none(), junk, st.builds(lambda a, n, b: a + n + b, pads, numbers, pads))


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_matches_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = df.select("i", parse_measure("t").alias("p"), is_bad_text("t").alias("bad")).orderBy("i").collect()
    for r, v in zip(got, values):
        assert r["p"] == python_parse(v), v
        assert r["bad"] == python_bad(v), v


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up values chosen to stress quoting; none are real names.
    rows = [(1, "plain", 1.5), (2, "comma, inside", None), (3, 'say "hi"', 2.0), (4, "  edge spaces  ", 0.0),
            (5, "two\nlines", 3.25), (6, "", 4.0), (7, None, 5.0), (8, "Mañana · ünïcode", -1.0)]
    df = spark.createDataFrame(rows, "id long, name string, x double")
    path = str(tmp_path / "out.csv")
    write_csv(df, path, single_file=True)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert len([p for p in (tmp_path / "out.csv").iterdir() if p.name.endswith(".csv")]) == 1


def test_bi_csv_rounds_half_to_even_and_keeps_ids(spark, tmp_path):
    from adpulse.sources.sinks import export_bi_csv
    df = spark.createDataFrame([(10**15 + 1, 0.125, 0.135, None)], "ad_id long, a double, b double, c double")
    schema = export_bi_csv(df, str(tmp_path / "bi.csv"))
    row = read_csv(spark, str(tmp_path / "bi.csv"), schema).first()
    assert row["ad_id"] == 10**15 + 1
    assert row["a"] == Decimal("0.12") and row["b"] == Decimal("0.14") and row["c"] is None
    assert {f.name: f.dataType.simpleString() for f in schema.fields} == {
        "ad_id": "bigint", "a": "decimal(38,2)", "b": "decimal(38,2)", "c": "decimal(38,2)"}


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_existing_folders_are_never_written_over(spark, tmp_path, write):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "kept.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        write(spark.range(1), str(tmp_path / "out"))
    assert (tmp_path / "out" / "kept.txt").read_text() == "kept"
