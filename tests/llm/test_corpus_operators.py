"""Mixing, packing, vector search and quality scores on small made-up tables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import mixing, packing, quality, vector_search

DOCS = "doc_id long, text string, source string, n_chars long, taken string"


def test_apportionment_gives_each_seat_to_the_highest_quotient(spark):
    votes = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0}
    for seats in (0, 1, 7, 100):
        want: Counter = Counter()
        for _ in range(seats):
            want[min(votes, key=lambda k: (-votes[k] / (2 * want[k] + 1), k))] += 1
        rows = mixing.apportion(spark.createDataFrame([*votes.items()], "name string, votes double"), [], "votes", F.lit(seats), ["name"])
        assert {r["name"]: r["seats"] for r in rows.collect()} == {k: want[k] for k in votes}


def test_mix_meets_targets_and_cuts_texts_at_words(spark):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(i % 50)), "abc"[i % 3] if i % 7 else None, 0, "clash") for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, "a", None, None), (1001, "tiny text", "z", 0, None), *rows[:3]], DOCS)
    mixed = mixing.mix_sources(docs.drop("taken"), [1, 2, 3], shard_words=2000).collect()
    assert len(mixed) == 605
    sources = {r["source"]: (r["source_size"], r["target"]) for r in mixed}
    taken = Counter()
    for r in mixed:
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    for source, (size, target) in sources.items():
        assert target <= 3 * size and abs(taken[source] - target) <= 64 + 0.02 * target
    assert sum(t for _, t in sources.values()) == pytest.approx(sum(s for s, _ in sources.values()))
    texts = mixing.mixed_texts(docs, [1, 2, 3])
    assert texts.columns == docs.columns and texts.select(F.sum(mixing.word_count())).first()[0] == pytest.approx(sum(taken.values()), abs=200)
    assert mixing.mixed_texts(docs.limit(0), [1, 2, 3]).count() == 0


def test_small_sources_come_near_their_targets(spark):
    docs = spark.createDataFrame([(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate([("a", 10), ("b", 4), ("c", 6)])], "doc_id long, text string, source string")
    for r in mixing.mix_sources(docs, [1, 2, 3]).collect():
        assert abs(r["taken"] - r["target"]) <= 1 and r["taken"] <= 3 * r["size"]
    large = spark.createDataFrame([(i, "w " * 500, "big") for i in range(400)] + [(900, "just five words in here", "tiny")], docs.schema)
    rows = mixing.mix_sources(large, [1, 2, 3]).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 1 + 1e-3 * r["target"] for r in rows)


def test_the_words_taken_are_those_of_the_mixed_texts(spark):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(1 + i % 40)), "abc"[i % 3], "keep me", 7, 8.5) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, copies int, `a.b` double")
    taken = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs, [1, 2, 3]).collect()}
    texts = mixing.mixed_texts(docs, [1, 2, 3]).collect()
    words, original = Counter(), {r[0]: r[1] for r in rows}
    for r in texts:
        assert r["text"].strip() in original[r["doc_id"]] and tuple(r)[3:] == ("keep me", 7, 8.5)
        words[r["doc_id"]] += len(r["text"].split())
    assert words == Counter({k: n for k, n in taken.items() if n})


def test_packing_places_every_piece_and_meets_the_bound(spark):
    lengths = np.minimum(np.random.default_rng(4).lognormal(6, 1, 3000).astype(int) + 1, 4096)
    pieces = spark.createDataFrame([(i, 0, 0, int(n), 7) for i, n in enumerate(lengths)] + [(1, 0, 0, int(lengths[1]), 7)],
                                   "doc_id long, piece int, start long, length long, ids_crc32 long")
    rows = packing.pack_pieces(pieces, per_partition=500).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter([*range(3000), 1])
    sequences: dict = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 4096
    assert len(sequences) <= packing.sequence_bound(np.bincount([*lengths, lengths[1]], minlength=4097)) + 1
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def test_bound_never_exceeds_the_best_packing():
    random = np.random.default_rng(5)
    for _ in range(200):
        lengths = random.integers(1, 13, random.integers(1, 40))
        found = len(packing.best_fit(lengths, 12)[2])
        assert packing.sequence_bound(np.bincount(lengths, minlength=13)) <= found
    assert packing.sequence_bound(np.bincount([7] * 10, minlength=13)) == 10  # no two fit together


def test_neighbours_equal_brute_force(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(1500, 8)) + 3 * random.normal(size=(6, 8))[random.integers(0, 6, 1500)]
    vectors[100:400] = vectors[50]  # many copies
    odd = [(2000, None), (2050, [0.0] * 8), (2100, [float("nan")] * 8), (2150, [None] * 8), (2200, [1.0] * 3), (None, [1.0] * 8)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), (50, vectors[50].tolist()), *odd], "vec_id long, embedding array<double>")
    got: dict = {}
    for r in vector_search.nearest_neighbours(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    near = vector_search.unit(vectors) @ vector_search.unit(vectors).T
    want = {i: [j for j in np.lexsort((np.arange(1500), -near[i].round(12))) if j != i][:5] for i in range(0, 1500, 50)}
    assert got.keys() == want.keys() and got[50] == want[50] == [100, 101, 102, 103, 104]
    assert sum(len({*got[i]} & {*want[i]}) for i in want) >= 0.9 * 5 * len(want)
    few = vector_search.nearest_neighbours(table.where("vec_id < 3"), "vec_id = 0")
    assert few.count() == 2 and vector_search.nearest_neighbours(table.limit(0), "true").count() == 0


def test_large_leaves_are_split_again(spark, monkeypatch):
    for name, value in {"SAMPLE_VECTORS": 400, "LEAF_VECTORS": 20, "LARGE_LEAF": 80, "BLOCK_VECTORS": 150}.items():
        monkeypatch.setattr(vector_search, name, value)
    tables, keep = {}, vector_search.written
    monkeypatch.setattr(vector_search, "written", lambda df, purpose: tables.setdefault(purpose, []).append(keep(df, purpose)) or tables[purpose][-1])
    random = np.random.default_rng(12)
    vectors = random.normal(size=(6000, 6)) + 2 * random.normal(size=(5, 6))[random.integers(0, 5, 6000)]
    vectors[5000:5300] = np.outer(np.arange(2, 302), vectors[7])  # one direction, which no tree can split
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got: dict = {}
    for r in vector_search.nearest_neighbours(table, "vec_id % 50 = 0").collect():
        got.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
    near = vector_search.unit(vectors) @ vector_search.unit(vectors).T
    np.fill_diagonal(near, -2)
    least = np.sort(near, axis=1)[:, -5] - 1e-9
    assert len(got) == 120 and all(len(found) == 5 for found in got.values())
    assert np.mean([score >= least[i] for i, found in got.items() for score in found.values()]) >= 0.9
    sizes = sorted(r["count"] for r in tables["indexed"][-1].groupBy("leaf").count().collect())
    assert len(tables["indexed"]) > 1 and sum(sizes) == 6000 and sizes[-2] <= 80 and sizes[-1] >= 301


def test_an_id_with_two_vectors_is_found_once(spark):
    vectors = np.random.default_rng(3).normal(size=(30, 4)).tolist()
    table = spark.createDataFrame([(i % 20, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got: dict = {}
    for r in vector_search.nearest_neighbours(table, "vec_id < 4").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert all(len(ids) == len({*ids}) == 5 and i not in ids for i, ids in got.items()) and len(got) == 4


def test_long_texts_are_read_some_passages_at_a_time(monkeypatch):
    text = "".join(map(chr, np.random.default_rng(4).integers(32, 500, 20_000)))
    whole = quality.passage_features(text)
    monkeypatch.setattr(quality, "PASSAGES_AT_ONCE", 3)
    assert np.array_equal(quality.passage_features(text), whole) and len(whole) > 20
    assert quality.passage_features("").shape == (1, quality.FEATURES)


def test_a_small_cluster_still_gets_all_its_neighbours(spark):
    random = np.random.default_rng(9)
    centers = np.repeat(np.eye(8)[:3], [290, 290, 3], axis=0)
    vectors = centers + 0.001 * random.normal(size=centers.shape)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = vector_search.nearest_neighbours(table, "vec_id in (0, 580)").orderBy("query_id", "rank").collect()
    assert [r["query_id"] for r in got] == [0] * 5 + [580] * 5 and {r["vec_id"] for r in got[5:7]} == {581, 582}


def test_quality_model_separates_held_out_documents(spark):
    random = np.random.default_rng(7)
    words = ["river", "stone", "letter", "garden", "evening", "carries", "slowly", "under"]
    good = lambda: " ".join(random.choice(words, random.integers(20, 400))) + "."
    rows = [(i, good() if i % 3 else " ".join(w + "$%&*#"[j % 5] * 3 for j, w in enumerate(good().split()))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(900, None)], "doc_id long, quality int")
    scored = quality.quality_scores(docs, quality.train_quality(docs, labels)).withColumn("held_out", quality.held_out())
    tested = [(r["quality_score"] >= 0.3, r["doc_id"] % 3 > 0) for r in scored.where("held_out and doc_id < 400").collect()]
    assert len(tested) > 50 and np.mean([a == b for a, b in tested]) > 0.95
    assert all(0 <= r["quality_score"] <= 1 for r in scored.collect())
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == 402  # nothing learned, nothing rejected


def test_gradients_equal_finite_differences():
    model = quality.AttentionModel(hidden=5, gate=4)
    random = np.random.default_rng(8)
    model.weights["score"] = random.normal(size=5)
    rows, starts, labels = random.normal(size=(9, quality.FEATURES)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])
    loss = lambda: -np.mean(np.log(np.where(labels == 1, s := model._forward(rows, starts)[-1], 1 - s)))
    slopes = model._gradients(rows, starts, labels)
    for name, weights in model.weights.items():
        at = tuple(0 for _ in weights.shape)
        weights[at] += 1e-6
        up = loss()
        weights[at] -= 2e-6
        assert slopes[name][at] == pytest.approx((up - loss()) / 2e-6, abs=1e-5)
        weights[at] += 1e-6
