"""Encoding whole texts with a ``tokenizers`` file, one distinct pre-token at a time.

Byte-pair merges never cross pre-tokens, so a text's ids are the ids of its
pre-tokens one after another. Each task splits a text with the file's own
pattern, asks the library only for pre-tokens it has not met, and joins the
remembered ids. Texts outside a plain Latin alphabet, or with one of the file's
special strings, go to the library whole: there character classes and
normalisation could differ between the two splitters.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Characters of plain texts: tab, line ends, printable ASCII, and Latin letters and signs
# up to U+017F without U+0130, whose lower case is two characters.
_NOT_PLAIN = re.compile("[^\t\n\r -~\xa1-įı-ſ]")
_PLAIN = [chr(i) for i in range(0x180)]
_LETTERS = "".join(re.escape(c) for c in _PLAIN if unicodedata.category(c)[0] == "L")
_DIGITS = "".join(re.escape(c) for c in _PLAIN if unicodedata.category(c)[0] == "N")

# How byte-level tokenizers split text when their file names no pattern of its own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

CHARS_PER_CALL = 1_000_000
REMEMBERED = 500_000


def _plain_pattern(pattern: str) -> re.Pattern:
    """The pattern for plain texts, with Unicode classes written out as characters."""
    pattern = pattern.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{_LETTERS}{_DIGITS}]")
    pattern = re.sub(r"\[(\\p\{[LN]\})\]", r"\1", pattern)
    return re.compile(pattern.replace(r"\p{L}", f"[{_LETTERS}]").replace(r"\p{N}", f"[{_DIGITS}]"))


def _split_rule(spec: dict) -> tuple[re.Pattern | None, bool]:
    """The file's split pattern and whether it lower-cases; no pattern if it splits in another way."""
    parts = lambda x, key: (x or {}).get(key, [x] if x else [])
    normalizers = {x["type"] for x in parts(spec.get("normalizer"), "normalizers")}
    splitters = parts(spec.get("pre_tokenizer"), "pretokenizers")
    if spec["model"]["type"] != "BPE" or normalizers - {"NFC", "Replace", "Lowercase"}:
        return None, False
    if [x["type"] for x in splitters] == ["ByteLevel"] and splitters[0]["use_regex"] \
            and not splitters[0]["add_prefix_space"] and not normalizers:
        return _plain_pattern(BYTE_LEVEL_PATTERN), False
    if [x["type"] for x in splitters] == ["Split", "ByteLevel"] and splitters[0]["invert"] \
            and splitters[0]["behavior"] == "Removed" and not splitters[1]["use_regex"]:
        return _plain_pattern(splitters[0]["pattern"]["Regex"]), "Lowercase" in normalizers
    return None, False


class TextEncoder:
    """Encodes or counts texts as the library does, without added special tokens."""

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.special = [x["content"] for x in spec.get("added_tokens", [])]
        self.pattern, self.lower = _split_rule(spec)
        self.remembered = remembered
        self.ids: dict[str, bytes] = {}
        self.counts: dict[str, int] = {}
        self.proven: dict[str, int] = {}

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def pre_tokens(self, text: str) -> list[str] | None:
        """The text's pre-tokens, or None if the library must take it whole."""
        if self.pattern is None or _NOT_PLAIN.search(text) or any(s in text for s in self.special):
            return None
        return self.pattern.findall(text.lower() if self.lower else text)

    def _alone(self, pre_token: str) -> list[int]:
        """The ids of one plain pre-token, straight from the library's model."""
        return [t.id for t in self.library.model.tokenize(pre_token.translate(_BYTE_TEXT))]

    def _through(self, known: dict, texts: list[str], value, total) -> Iterator:
        """Per text ``total`` of its pre-tokens' values; ``value`` makes one from ids."""
        split = [self.pre_tokens(t) for t in texts]
        met = set().union(*[s for s in split if s])
        new = [s for s in met if s not in known]
        if len(known) + len(new) > self.remembered:
            known.clear()
            known.update(self.proven if known is self.counts else {})
            met = set().union(*[s for s in split if s])
        new = [s for s in met if s not in known]
        known.update((s, value(self._alone(s))) for s in new)
        for text, pieces in zip(texts, split):
            yield value(self._whole([text])[0]) if pieces is None else total(map(known.__getitem__, pieces))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        packed = lambda ids: array("I", ids).tobytes()
        for x in self._through(self.ids, texts, packed, b"".join):
            yield np.frombuffer(x, "<u4")

    def single_tokens(self) -> set[str]:
        """Vocabulary strings that, encoded alone, are one pre-token and one token."""
        words = {s for t in self.library.get_vocab() if (s := self._readable(t))}
        words = [w for w in words if self.pre_tokens(w) == [w]]
        return {w for w, ids in zip(words, self._whole(words)) if len(ids) == 1}

    def take_as_single(self, words: set[str]) -> None:
        """Count these pre-tokens as one token each, without asking the library."""
        if not self.proven:
            self.proven = dict.fromkeys(words, 1)
            self.counts |= self.proven

    def _readable(self, token: str) -> str:
        """The text that a vocabulary entry stands for, empty if it is no whole text."""
        suffix = self.library.model.end_of_word_suffix or ""
        try:
            return bytes(_BYTE_OF[c] for c in token.removesuffix(suffix)).decode()
        except (KeyError, UnicodeDecodeError):
            return ""

    def count(self, texts: list[str]) -> Iterator[int]:
        """The number of tokens of each text."""
        return self._through(self.counts, texts, len, sum)


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


_BYTE_OF = _byte_characters()
_CHARACTER_OF = {b: c for c, b in _BYTE_OF.items()}
# A plain character as byte-level vocabularies write its UTF-8 bytes.
_BYTE_TEXT = {ord(c): "".join(map(_CHARACTER_OF.get, c.encode())) for c in _PLAIN}
_ENCODERS: dict[int, TextEncoder] = {}


def shared_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text for all tasks: its size doesn't depend on the data."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def task_encoder(tokenizer: Broadcast, remembered: int = REMEMBERED) -> TextEncoder:
    """This worker process's encoder; it keeps what it has learned from task to task."""
    key = hash((tokenizer.value, remembered))
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(tokenizer.value, remembered)
    return _ENCODERS[key]


def in_calls(texts: Iterable[str | None], chars: int = CHARS_PER_CALL) -> Iterator[list[str]]:
    """Texts (null: empty) in runs of about ``chars`` characters, which bounds a task's memory."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run
