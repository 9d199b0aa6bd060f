"""Repeated passages against brute force over made-up texts."""

from __future__ import annotations

import numpy as np
import pytest
import zstandard

from adpulse.llm import repeats
from adpulse.llm.suffix_arrays import shared_prefixes, suffix_array

COLUMNS = "doc_id long, text string, batch string, spans string"


def test_suffix_arrays_equal_sorted_suffixes():
    random = np.random.default_rng(1)
    for i in range(400):
        data = random.integers(0, 2 + i % 5, random.integers(0, 60)).astype(np.uint8) + np.uint8(i % 2 * 250)
        data = np.tile(data, 1 + i % 3)
        text = data.tobytes()
        assert suffix_array(data).tolist() == sorted(range(len(text)), key=lambda j: text[j:])
        near = [text[j:j + 9] for j in suffix_array(data, 9)]
        assert near == sorted(near)


def test_chosen_suffixes_are_sorted_without_the_others():
    data = np.random.default_rng(3).integers(0, 3, 5000).astype(np.uint8)
    text, starts = data.tobytes(), np.arange(7, 4900, 5)
    order = suffix_array(data, 50, starts)
    assert sorted(order) == starts.tolist()
    near = [text[j:j + 50] for j in order]
    assert near == sorted(near)


def test_shared_prefixes_stand_in_text_order():
    data = np.frombuffer(b"banana banana " + bytes(8), np.uint8)
    order = suffix_array(data[:14])
    order = order[order < 7]
    assert shared_prefixes(data, order, 8)[:7].tolist() == [0, 3, 2, 1, 0, 0, 0]


def brute_force(rows: list[tuple]) -> list[tuple]:
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    owners: dict[bytes, float] = {}
    for i, text in texts:
        for j in range(len(text) - 49):
            owners[text[j:j + 50]] = min(i, owners.get(text[j:j + 50], i))
    out = []
    for (doc_id, _), (i, text) in zip(rows, texts):
        gone = [False] * len(text)
        for j in range(len(text) - 49):
            if owners[text[j:j + 50]] < i:
                gone[j:j + 50] = [True] * 50
        spans = [j for j in range(len(text)) if gone[j] and not (j and gone[j - 1])]
        out.append((doc_id, len(text), sum(gone), spans, bytes(b for b, x in zip(text, gone) if not x)))
    return sorted(out, key=str)


def odd_texts() -> list[tuple]:
    random = np.random.default_rng(2)
    words = ["river", "stone", "über", "evening", "a", "carries", "日本", "slowly"]
    prose = lambda n: " ".join(random.choice(words, n))
    shared = [prose(n) for n in (8, 9, 10, 40, 200)]
    rows = [(int(i), " ".join([prose(random.integers(0, 30)), shared[i % 5], prose(random.integers(0, 30))])) for i in random.permutation(150)]
    exact = "0123456789" * 5
    rows += [(200, exact), (201, "x" + exact + "y"), (202, exact[:49]), (203, "a" * 500), (204, "b" + "a" * 300), (205, "ab" * 200), (-7, "ab" * 30)]
    return [*rows, (300, None), (301, ""), (302, shared[4]), (302, shared[4]), (None, shared[4]), (None, shared[3])]


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 3])
def test_cut_passages_equal_brute_force(spark, crowded):
    rows = odd_texts()
    docs = spark.createDataFrame([(*x, "clash", None) for x in rows], COLUMNS)
    got = [(r["doc_id"], r["n_bytes"], sum(s["length"] for s in r["spans"]), [s["start"] for s in r["spans"]], bytes(r["kept"]))
           for r in repeats.cut_repeats(docs, 3000, crowded).collect()]
    assert sorted(got, key=str) == brute_force(rows)


def test_a_passage_in_many_batches_stays_in_whole_stretches():
    data = np.random.default_rng(4).integers(97, 123, 300).astype(np.uint8).tobytes()
    batches = [repeats.Batch({"batch": i, "doc_ids": [i], "ends": [300], "data": zstandard.compress(data)}, 1) for i in range(1500)]
    sent = repeats.messages([x for b in batches for x in b.anchor_messages()])
    states = repeats._shared_anchors(sent, repeats.CROWDED)["payload"].to_pylist()
    assert {*b"".join(states)} == {1}


def test_no_documents(spark):
    assert repeats.cut_repeats(spark.createDataFrame([], COLUMNS)).count() == 0
