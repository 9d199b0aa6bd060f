"""Token alignment against plain loops over made-up texts."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from adpulse.llm import alignment
from adpulse.llm.work import tokenizer_path

BYTES, PIECES = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
TEXTS = ["The quick brown fox jumps.", None, "", " ", "  two  spaces\n\n\tand tabs ", "日本語 text 😀 naïve", "a <|endoftext|> b </s> <unk>", "▁", "x ▁ y", "ends in a space ", "  ", "a  \n b",
         "Überraschung über Überraschung", "The quick brown fox jumps.", "a" * 300 + " " * 70 + "b", "ﬁ é\r\n①", "unbelievably antidisestablishmentarian " * 40]


def plain_tokens(text: str | None) -> tuple[list, list]:
    """Both sides' (id, start, end), from the libraries alone."""
    library, pieces = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    encoded = library.encode(" " + (text or ""), add_special_tokens=False)
    a = [(i, bytes(alignment._BYTE_OF[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    b = [(i, bytes([int(p[1:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
    want = b" " + (text or "").encode()
    if not text or any(b"".join(x for _, x in side) != want for side in (a, b)):
        return [], []
    ends = lambda side: np.cumsum([len(x) for _, x in side]).tolist()
    return tuple([(i, e - len(x), e) for (i, x), e in zip(side, ends(side))] for side in (a, b))


def plain_report(rows: list[tuple]) -> list[tuple]:
    sides = [plain_tokens(text) for _, text in rows]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in sides]
    counts = Counter(x for some in links for x in set(some))
    best = {i: max(n for (k, _), n in counts.items() if k == i) for i, _ in counts}
    out = []
    for (doc_id, _), (a, b), some in zip(rows, sides, links):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((doc_id, len(a), len(b), len(groups), len(some), sum(counts[x] == best[x[0]] for x in some), sum(counts[x] for x in some), digest))
    return sorted(out, key=str)


def test_report_equals_plain_loops(spark):
    rows = [*((i * 5, t) for i, t in enumerate(TEXTS)), (0, TEXTS[0]), (None, "no id")]
    docs = spark.createDataFrame([(*x, "clash", 1) for x in rows], "doc_id long, text string, batch string, n_a int").repartition(3)
    want = plain_report(rows)
    for batch_chars in (50, alignment.BATCH_CHARS):
        assert sorted(map(tuple, alignment.align_documents(docs, BYTES, PIECES, batch_chars).collect()), key=str) == want
    groups = {str(r["doc_id"]): r["groups"] for r in alignment.token_groups(docs, BYTES, PIECES).collect()}
    assert all((sha256(groups[str(x[0])].encode()).hexdigest() if x[1] else "") == x[-1] for x in want)


def test_groups_end_at_every_shared_offset():
    random = np.random.default_rng(3)
    for i in range(300):
        size = random.integers(1, 400)
        a, b = (np.unique(np.append(random.integers(1, size + 1, random.integers(0, size)), size)) for _ in range(2))
        if i % 3 == 0:  # long intervals without shared cuts
            a, b = np.append(2 * a, 2 * size + 2), np.append(2 * b + 1, 2 * size + 2)
        want = [j + 1 for j, end in enumerate(a) if end in b]
        assert alignment.group_ends(a, b).tolist() == want
    assert len(alignment.group_ends(a[:0], b[:0])) == 0


def test_no_documents(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).count() == 0
