"""Document quality from labelled documents, by attention over passages.

Every passage of a document is encoded; a gated attention learned from the document labels
weighs the passages, and the weighted sum is scored. One bad page in a long document can
so count for more than its length. The model is fitted on a bounded sample of labelled
documents; scoring reads every whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.work import corpus_table

PASSAGE_BYTES = 1024
PASSAGES_AT_ONCE = 1024
TRAINING_DOCUMENTS = 5_000
LONGEST_TRAINING_TEXT = 512 * PASSAGE_BYTES
THRESHOLD = 0.3
FOLDS = 5
# Kinds of bytes whose shares describe a passage; bytes from 128 on belong to letters outside ASCII.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\r", b".,", b";:", b"!", b"?",
         b"'\"", b"-_", b"()[]{}<>", b"|", b"/\\", b"@", b"#$%&*", b"+=~^`", bytes(range(128, 256))]
KIND_OF = np.full(256, len(KINDS), np.int64)
for _i, _kind in enumerate(KINDS):
    KIND_OF[list(_kind)] = _i
PAIR_BINS, RUN_BINS = 64, 1024
FEATURES = len(KINDS) + 1 + PAIR_BINS + 1


def passage_features(text: str) -> np.ndarray:
    """One row per passage: shares of byte kinds and hashed byte pairs, and how varied its 5-byte runs are.

    A long text is worked off some passages at a time, so it takes little more memory than itself.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    passages, out = max(1, round(len(data) / PASSAGE_BYTES)), []
    for first in range(0, passages, PASSAGES_AT_ONCE):
        last = min(first + PASSAGES_AT_ONCE, passages)
        end = len(data) if last == passages else last * PASSAGE_BYTES
        out.append(_features(data[first * PASSAGE_BYTES:end + 4].astype(np.int64), end - first * PASSAGE_BYTES, last - first))
    return np.vstack(out)


def _features(data: np.ndarray, size: int, passages: int) -> np.ndarray:
    """The rows of ``passages`` that start in the first ``size`` bytes of ``data``; pairs and runs may end beyond."""
    at = np.minimum(np.arange(size) // PASSAGE_BYTES, passages - 1)
    lengths = np.maximum(np.bincount(at, minlength=passages), 1)[:, None]

    def share(values: np.ndarray, bins: int) -> np.ndarray:
        values = values[:size]
        return np.bincount(at[:len(values)] * bins + values, minlength=passages * bins).reshape(passages, bins)

    kinds = share(KIND_OF[data], len(KINDS) + 1) / lengths
    pairs = share((data[:-1] * 31 + data[1:] * 7) % PAIR_BINS, PAIR_BINS) / lengths
    runs = data[:-4] + data[1:-3] * 263 + data[2:-2] * 69169 + data[3:-1] * 18191447 + data[4:] * 4784350561 if len(data) > 4 else data[:0]
    varied = (share(runs * 2654435761 % 4294967291 % RUN_BINS, RUN_BINS) > 0).sum(axis=1, keepdims=True) / np.minimum(lengths, RUN_BINS)
    return np.hstack([kinds, pairs, varied]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class AttentionModel:
    """Encoder, gated attention and document score, fitted with Adam on the log loss."""

    def __init__(self, seed: int = 3, hidden: int = 32, gate: int = 16) -> None:
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.weights = {"encode": draw(0, FEATURES ** -0.5, (FEATURES, hidden)), "bias": np.zeros(hidden),
                        "look": draw(0, hidden ** -0.5, (hidden, gate)), "gate": draw(0, hidden ** -0.5, (hidden, gate)),
                        "attend": draw(0, gate ** -0.5, gate), "score": np.zeros(hidden), "prior": np.zeros(1)}

    def _forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple:
        w, sizes = self.weights, np.diff([*starts, len(rows)])
        encoded = np.maximum(rows @ w["encode"] + w["bias"], 0)
        look, gate = np.tanh(encoded @ w["look"]), _sigmoid(encoded @ w["gate"])
        raw = (look * gate) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return sizes, encoded, look, gate, attention, pooled, _sigmoid(pooled @ w["score"] + w["prior"])

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *map(len, documents)])[:-1]
        return self._forward((np.vstack(documents) - self.mean) / self.scale, starts)[-1]

    def _gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        sizes, encoded, look, gate, attention, pooled, score = self._forward(rows, starts)
        error = (score - labels) / len(labels)
        to_pooled = np.repeat(error, sizes)[:, None] * w["score"]
        to_attention = (to_pooled * encoded).sum(axis=1)
        mean = np.repeat(np.add.reduceat(attention * to_attention, starts), sizes)
        to_raw = attention * (to_attention - mean)
        to_look = to_raw[:, None] * w["attend"] * gate * (1 - look ** 2)
        to_gate = to_raw[:, None] * w["attend"] * look * gate * (1 - gate)
        to_encoded = (attention[:, None] * to_pooled + to_look @ w["look"].T + to_gate @ w["gate"].T) * (encoded > 0)
        return {"encode": rows.T @ to_encoded, "bias": to_encoded.sum(axis=0), "look": encoded.T @ to_look, "gate": encoded.T @ to_gate,
                "attend": to_raw @ (look * gate), "score": error @ pooled, "prior": np.array([error.sum()])}

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 3e-3) -> AttentionModel:
        """Fit to 0/1 labels. Without both labels every document scores the share of label 1 (0.5 without any)."""
        share = labels.mean() if len(labels) else 0.5
        if share in (0.0, 1.0) or not len(labels):
            self.weights["prior"] = np.array([np.log((share + 1e-6) / (1 - share + 1e-6))])
            return self
        rows = np.vstack(documents)
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        documents = [(x - self.mean) / self.scale for x in documents]
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        random, step = np.random.default_rng(11), 0
        for _ in range(epochs):
            order = random.permutation(len(documents))
            for chosen in (order[i:i + batch] for i in range(0, len(order), batch)):
                step += 1
                picked = [documents[i] for i in chosen]
                slopes = self._gradients(np.vstack(picked), np.cumsum([0, *map(len, picked)])[:-1], labels[chosen])
                for k, slope in slopes.items():
                    slope = slope + 1e-4 * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                    self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, longest: int = LONGEST_TRAINING_TEXT) -> AttentionModel:
    """Fit on at most ``most`` labelled documents that aren't held out, of up to ``longest`` bytes.

    ``labels`` has doc_id and quality (0 or 1; other values are ignored, of several the greatest counts).
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out() & F.col("doc_id").isNotNull())
    chosen = known.groupBy(F.col("doc_id").cast("long")).agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    @F.arrow_udf("binary")
    def features(text: pa.Array) -> pa.Array:
        return pa.array([passage_features(x.as_py() or "").tobytes() for x in text], pa.binary())

    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= longest)
    # ``chosen`` has at most ``most`` rows; of documents that share an id one is taken.
    rows = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text")).select(
        "doc_id", "quality", features("text").alias("features")).orderBy("doc_id").collect()
    return AttentionModel().fit([np.frombuffer(x["features"], np.float32).reshape(-1, FEATURES) for x in rows],
                                np.array([x["quality"] for x in rows], float))


def quality_score(docs: DataFrame, model: AttentionModel) -> Column:
    """The score (0 to 1) of each whole text of ``docs``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        out: list[float] = []
        for i in range(0, len(text), 200):
            out += shared.value.scores([passage_features(x.as_py() or "") for x in text[i:i + 200]]).tolist()
        return pa.array(out, pa.float64())

    return score("text")


def quality_scores(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with the column quality_score, in place of one that it may have."""
    return docs.withColumn("quality_score", quality_score(docs, model))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with the held-out fifth marked for evaluation."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    model = train_quality(docs, corpus_table(spark, root, "labels"))
    scored = quality_scores(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with their columns."""
    return docs.where(quality_score(docs, train_quality(docs, labels)) >= threshold)
