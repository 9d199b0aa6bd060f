"""Which tokens of two tokenizers stand for the same bytes, in every document.

Byte offsets where tokens of both end are shared cuts. An interval is divided at a shared cut
near its middle and both halves again, until no cut is left inside: such an interval is a group.
All intervals of one depth are divided at once. Tokens whose bytes overlap are linked; how many
documents link two ids is counted over the whole corpus. Batches of documents send buckets of
ids their counts and get the corpus-wide ones back, so no table of all pairs is ever in one place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.exchange import MESSAGE, answers, messages, packed, unpacked
from adpulse.llm.tokens import _BYTE_OF, TextEncoder, in_calls, shared_tokenizer
from adpulse.llm.work import corpus_table, tokenizer_path, written

NEAR = 8  # tokens on either side of the middle that are tried before the whole interval is
BATCH_CHARS = 8_000_000
PAIR_BITS = 32
WORDS = re.compile(" *[^ ]+| +")
REMEMBERED = 500_000  # words
REPORT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def group_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many tokens of ``a`` lie before the end of each group; ``a`` and ``b`` are ascending end offsets with the same last one."""
    low, high, found = np.zeros(min(1, len(a)), np.int64), np.full(min(1, len(a)), len(a)), []
    while len(low):
        cut = np.zeros(len(low), np.int64)
        for away in range(2 * NEAR):
            at = (low + high) // 2 + (away + 1) // 2 * (1 if away % 2 else -1)
            some = np.flatnonzero((cut == 0) & (at > low) & (at < high))
            ends = a[at[some] - 1]
            shared = some[b[np.searchsorted(b, ends)] == ends]
            cut[shared] = at[shared]
        for i in np.flatnonzero((cut == 0) & (high - low > 2 * NEAR)).tolist():
            shared = low[i] + 1 + np.flatnonzero(np.isin(a[low[i]:high[i] - 1], b))
            if len(shared):
                cut[i] = shared[np.argmin(np.abs(shared - (low[i] + high[i]) // 2))]
        found.append(high[cut == 0])
        low, high, cut = low[cut > 0], high[cut > 0], cut[cut > 0]
        low, high = np.stack([low, cut], 1).ravel(), np.stack([cut, high], 1).ravel()
    return np.sort(np.concatenate(found)) if found else low


class TokenizerPair:
    """A byte-level tokenizer (A), which gets a space before each text, and a piece model (B), which adds one itself."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = TextEncoder(byte_tokenizer, 1_000_000), SentencePieceProcessor(model_proto=piece_model)
        self.a.library.encode_special_tokens = True  # their strings in a text are ordinary text
        tokens = {i: token for token, i in self.a.library.get_vocab().items()}
        self.a_bytes = [bytes(_BYTE_OF.get(c, 0) for c in tokens.get(i, "")) for i in range(max(tokens) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        # No piece has a space after another character, so words with the spaces before them never merge.
        self.by_word, self.known = not any("▁" in x.lstrip("▁") for x in pieces), {}
        self.a_sizes, self.b_sizes = (np.array([*map(len, x)], np.int64) for x in (self.a_bytes, self.b_bytes))
        # Each id as text, with what follows it inside a group and at the end of its side.
        self.a_text, self.b_text = (np.array([f"{i}{end}" for i in range(n) for end in ends], object)
                                    for n, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")))

    def _piece_ids(self, text: str, words: list[str]) -> np.ndarray | None:
        """Piece ids of a space and ``text``, which ``words`` make up; None if the pieces' bytes differ from it."""
        found = [*map(self.known.get, words)] if self.by_word else [self._checked(text, self.b.encode(text))]
        return None if None in found else np.frombuffer(b"".join(found), "<u4")

    def _checked(self, text: str, ids: list[int]) -> bytes | None:
        same = b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + text.encode()
        return np.array(ids, "<u4").tobytes() if same else None

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both tokenizers' ids of each text; none if their bytes aren't those of a space and the text."""
        texts = [" " + x for x in texts]
        words = [WORDS.findall(x) if self.by_word else [] for x in texts]
        met = set().union(*words)
        new = [x for x in met if x not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, [*met]
        self.known |= {x: self._checked(x[1:], ids) for x, ids in zip(new, self.b.encode([x[1:] for x in new], num_threads=1))}
        if " " in met:  # the model gives an empty text no piece
            self.known[" "] = self._checked("", [self.b.piece_to_id("▁")])
        out, nothing = [], np.zeros(0, np.int64)
        for text, a, some in zip(texts, self.a.encode(texts), words):
            b = self._piece_ids(text[1:], some) if len(text) > 1 else None
            # Without a normalizer byte-level ids give back their text.
            if b is not None and (self.a.library.normalizer is None or b"".join(map(self.a_bytes.__getitem__, a.tolist())) == text.encode()):
                out.append((a.astype(np.int64), b.astype(np.int64)))
            else:
                out.append((nothing, nothing))
        return out


class Alignment:
    """The groups and links of some texts, taken together: every text's end is a shared cut."""

    def __init__(self, pair: TokenizerPair, texts: list[str]) -> None:
        encoded = pair.encode(texts)
        self.pair = pair
        self.a, self.b = (np.concatenate([x[i] for x in encoded]) for i in (0, 1))
        self.n_a, self.n_b = (np.array([len(x[i]) for x in encoded], np.int64) for i in (0, 1))
        self.a_ends, self.b_ends = np.cumsum(pair.a_sizes[self.a]), np.cumsum(pair.b_sizes[self.b])
        self.a_cuts = group_ends(self.a_ends, self.b_ends)
        self.b_cuts = np.searchsorted(self.b_ends, self.a_ends[self.a_cuts - 1]) + 1
        before = np.concatenate([[0], np.searchsorted(self.a_cuts, np.cumsum(self.n_a), side="right")])
        self.n_groups = np.diff(before)

    def groups(self) -> list[str]:
        """Per text its groups, such as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        last_a[self.a_cuts - 1] = last_b[self.b_cuts - 1] = 1
        sizes_a, sizes_b = np.diff(self.a_cuts, prepend=0), np.diff(self.b_cuts, prepend=0)
        parts = np.empty(len(self.a) + len(self.b), object)
        parts[np.arange(len(self.a)) + np.repeat(self.b_cuts - sizes_b, sizes_a)] = self.pair.a_text[2 * self.a + last_a]
        parts[np.arange(len(self.b)) + np.repeat(self.a_cuts, sizes_b)] = self.pair.b_text[2 * self.b + last_b]
        ends, parts = np.cumsum(self.n_a + self.n_b).tolist(), parts.tolist()
        return ["".join(parts[low:high])[:-1] for low, high in zip([0, *ends], ends)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, id pair and number of links, by text and pair."""
        # Between two neighbouring ends of either side lies one overlap.
        ends = np.concatenate([self.a_ends, self.b_ends])
        ends.sort(kind="stable")
        ends = ends[np.append(True, ends[1:] != ends[:-1])] if len(ends) else ends
        of_a = np.searchsorted(self.a_ends, ends)
        text = np.repeat(np.arange(len(self.n_a)), self.n_a)[of_a]
        pairs = self.a[of_a] << PAIR_BITS | self.b[np.searchsorted(self.b_ends, ends)]
        order = np.argsort(pairs, kind="stable")
        order = order[np.argsort(text[order].astype(np.uint16) if len(self.n_a) < 1 << 16 else text[order], kind="stable")]
        text, pairs = text[order], pairs[order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pairs[1:] != pairs[:-1]))) if len(text) else order
        return text[new], pairs[new], np.diff(np.append(new, len(text)))


_PAIRS: dict[int, TokenizerPair] = {}


def task_pair(byte_tokenizer: Broadcast, piece_model: Broadcast) -> TokenizerPair:
    """This worker process's tokenizers."""
    key = hash((byte_tokenizer.value, piece_model.value))
    if key not in _PAIRS:
        _PAIRS[key] = TokenizerPair(byte_tokenizer.value, piece_model.value)
    return _PAIRS[key]


def _shared(spark: SparkSession, byte_tokenizer: str, piece_model: str) -> tuple[Broadcast, Broadcast]:
    with open(piece_model, "rb") as f:
        return shared_tokenizer(spark, byte_tokenizer), spark.sparkContext.broadcast(f.read())


def token_groups(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """(doc_id, groups) for every row of ``docs``: ids of both tokenizers as in ``a1,a2|b1;a3|b2,b3``, empty without tokens."""
    shared = _shared(docs.sparkSession, byte_tokenizer, piece_model)

    def align(batches):
        for batch in batches:
            groups = [x for run in in_calls(x.as_py() for x in batch["text"]) for x in Alignment(task_pair(*shared), run).groups()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(groups, pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, "doc_id long, groups string")


class _Links:
    """What a batch keeps of its documents until the corpus-wide counts are known."""

    def __init__(self, buckets: int) -> None:
        self.buckets, self.chars, self.doc_ids = buckets, 0, []
        self.columns: list[list] = [[] for _ in range(5)]
        self.parts: list[tuple] = []

    def add(self, doc_ids: list, texts: list[str], found: Alignment) -> None:
        text, pairs, links = found.links()
        self.parts.append((text + len(self.doc_ids), pairs, links))
        digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in found.groups()]
        total = np.bincount(text, links, len(texts)).astype(np.int64)
        for column, values in zip(self.columns, (found.n_a, found.n_b, found.n_groups, total, digests)):
            column += list(values)
        self.doc_ids += doc_ids
        self.chars += sum(map(len, texts))

    def row(self, number: int) -> pa.RecordBatch:
        """The documents' own figures, and the batch's different pairs by bucket with the documents that have each."""
        text, pairs, links = (np.concatenate(x) for x in zip(*self.parts))
        different, at, n = np.unique(pairs, return_inverse=True, return_counts=True)
        order = np.argsort((different >> PAIR_BITS) % self.buckets, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        at = place[at]
        order_in_text = np.lexsort((at, text))  # small steps between neighbours take little room
        steps = np.diff(at[order_in_text], prepend=0).astype(np.int32)
        kept = packed(np.bincount(text, minlength=len(self.doc_ids)), steps, links[order_in_text].astype(np.int32),
                      *(np.array(x) for x in self.columns))
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([self.doc_ids], pa.list_(pa.int64())), pa.array([kept], pa.binary()),
             pa.array([packed(different[order], n[order].astype(np.int32))], pa.binary())], ["batch", "doc_ids", "kept", "pairs"])


def _corpus_counts(sent: pa.Table) -> pa.Table:
    """Per pair of each message its count in the corpus, and whether that is the highest of its A id."""
    lists = [unpacked(x.as_py()) for x in sent["payload"]]
    pairs, counts = (np.concatenate(x) for x in zip(*lists))
    different, at = np.unique(pairs, return_inverse=True)
    totals = np.bincount(at, counts).astype(np.int64)
    first = np.flatnonzero(np.diff(different >> PAIR_BITS, prepend=-1))
    best = totals == np.repeat(np.maximum.reduceat(totals, first), np.diff(np.append(first, len(totals))))
    out, done = [], 0
    for batch, bucket, (own, _) in zip(sent["batch"].to_pylist(), sent["bucket"].to_pylist(), lists):
        mine = at[done:done + len(own)]
        done += len(own)
        out.append((batch, bucket, 1, packed(totals[mine], best[mine])))
    return messages(out)


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str, batch_chars: int = BATCH_CHARS) -> DataFrame:
    """Alignment figures for every row of ``docs`` (doc_id, text).

    n_a, n_b, n_groups and n_links count tokens, groups and overlapping token pairs. An id pair's count is the
    number of rows that link it; count_sum adds it up over the row's links, n_best counts links whose pair no
    other pair of the same A id exceeds. groups_sha256 is the digest of :func:`token_groups`. Null and empty
    texts, and those that a tokenizer can't give back, have no tokens: zeros and an empty digest. Rows that
    share a doc_id count each; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = _shared(spark, byte_tokenizer, piece_model)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def align(batches: Iterable[pa.RecordBatch]):
        links, number = _Links(buckets), TaskContext.get().partitionId() << 32
        for batch in batches:
            doc_ids, row = batch["doc_id"].to_pylist(), 0
            for run in in_calls(x.as_py() for x in batch["text"]):
                links.add(doc_ids[row:row + len(run)], run, Alignment(task_pair(*shared), run))
                row += len(run)
                if links.chars >= batch_chars:
                    yield links.row(number)
                    links, number = _Links(buckets), number + 1
        if links.doc_ids:
            yield links.row(number)

    def send(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            for number, payload in zip(batch["batch"].to_pylist(), batch["pairs"]):
                pairs, counts = unpacked(payload.as_py())
                of = (pairs >> PAIR_BITS) % buckets
                cuts = np.flatnonzero(np.diff(of, prepend=-1)).tolist()
                yield from messages([(number, int(of[low]), 1, packed(pairs[low:high], counts[low:high]))
                                     for low, high in zip(cuts, [*cuts[1:], len(of)])]).to_batches()

    def report(kept: pa.Table, received: pa.Table) -> pa.Table:
        sizes, steps, links, *columns = unpacked(kept["kept"][0].as_py())
        replies = [unpacked(x) for _, x in sorted(answers(received, 1).items())] or [(np.zeros(0, np.int64), np.zeros(0, bool))]
        counts, best = (np.concatenate(x) for x in zip(*replies))
        at, ends = np.cumsum(steps), np.cumsum(sizes)
        summed = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])
        n_a, n_b, n_groups, n_links, digests = columns
        values = [kept["doc_ids"][0].as_py(), n_a, n_b, n_groups, n_links, summed(links * best[at]), summed(links * counts[at]), digests.tolist()]
        return pa.table([pa.array(x, pa.string() if i == 7 else pa.int64()) for i, x in enumerate(values)],
                        names=[x.split()[0] for x in REPORT.split(", ")])

    aligned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "batch long, doc_ids array<long>, kept binary, pairs binary")
    aligned = written(aligned, "token-links")
    counted = aligned.select("batch", "pairs").mapInArrow(send, MESSAGE).groupBy("bucket").applyInArrow(_corpus_counts, MESSAGE)
    return aligned.select("batch", "doc_ids", "kept").groupBy("batch").cogroup(counted.groupBy("batch")).applyInArrow(report, REPORT)


def aligned_corpus(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public vocabularies match over the corpus, to carry embeddings from one to the other."""
    return align_documents(corpus_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
