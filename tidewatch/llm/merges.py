"""Byte-pair encoding by an automaton compiled from the merges.

A byte-pair vocabulary is a list of merges, applied one after the other to a word's bytes.
The automaton accepts exactly the token sequences that this leaves. Its states are tokens
(the one read last) and so are its labels. It starts with one state for every byte and all
arcs between them; every merge then adds a gadget: the pair can no longer be read as two
arcs, and a new token takes its place. Encoding a word follows the arcs that spell its
bytes; decoding emits the arcs' labels.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tidewatch.llm.workers import prepare_workers

#: How a byte-level vocabulary splits a text into the words within which bytes merge.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED_WORDS = 300_000
CACHED_ARCS = 2_000_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file: printable
    ones for themselves, all others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    """``labels`` are the bytes of every token, ``merges`` pairs of tokens with the token they
    make, in order of priority. A token made by a merge comes after both of its parts."""

    def __init__(self, labels: list[bytes], merges: list[tuple[int, int, int]]):
        self.labels = labels
        self.size, self.longest = len(labels), max(map(len, labels), default=0)
        self.born = [-1] * self.size
        self.left, self.right = [-1] * self.size, [-1] * self.size
        self.known = [False] * self.size
        self.removed: dict[int, int] = {}
        self.arcs: dict[int, bool] = {}
        self.tokens: dict[str, int] = {}  # by label, each byte as one character
        self.starts = ahocorasick.Automaton()  # the same labels, to see how far a word goes along with one
        for token, label in enumerate(labels):
            if len(label) == 1:
                self._name(token)
        for step, (first, second, token) in enumerate(merges):
            self._add_gadget(step, first, second, token)

    def _name(self, token: int) -> None:
        label = self.labels[token].decode("latin-1")
        self.known[token], self.tokens[label] = True, token
        self.starts.add_word(label, token)

    def _add_gadget(self, step: int, first: int, second: int, token: int) -> None:
        """From ``step`` on, state ``first`` has no arc ``second``. The new state has the arcs
        that ``second`` had until then, and arcs lead to it from wherever ``first`` could be
        read, but not from ``first`` itself if the pair is twice the same token: of three in a
        row the first two merge. Arcs are not copied; ``has_arc`` looks them up in the parts.
        A pair that never stands side by side changes nothing."""
        if not (self.known[first] and self.known[second] and self.has_arc(first, second)):
            return
        self.removed[first * self.size + second] = step
        self.born[token], self.left[token], self.right[token] = step, first, second
        self._name(token)

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` can follow ``state`` after all merges."""
        size, born, removed = self.size, self.born, self.removed
        until = size  # later than any merge
        while True:
            if removed.get(state * size + token, until) < until:
                return False
            until = max(born[state], born[token])
            if until < 0:
                return True
            new_state, new_token = born[state] == until, born[token] == until
            if new_token:
                if not new_state and self.left[token] == self.right[token] == state:
                    return False
                token = self.left[token]
            if new_state:
                state = self.right[state]

    def encode(self, word: bytes) -> list[int]:
        """The tokens of a word: the labels of the one path through the automaton that spells
        it. Long labels are tried first. Every beginning of the word has one state, so a place
        from which no path leads to the end is left for good."""
        text, n, size, known, arcs = word.decode("latin-1"), len(word), self.size, self.tokens, self.arcs
        tokens, left = [], set()
        start, end, state = 0, self.starts.longest_prefix(text[: self.longest]), -1
        while start < n:
            while end > start:
                token = known.get(text[start:end])
                if token is not None and end not in left:
                    if not start:
                        break
                    open_arc = arcs.get(state * size + token)
                    if open_arc is None:
                        if len(arcs) >= CACHED_ARCS:
                            arcs.clear()
                        open_arc = arcs[state * size + token] = self.has_arc(state, token)
                    if open_arc:
                        break
                end -= 1
            if end > start:
                tokens.append(token)
                state, start = token, end
                end += self.starts.longest_prefix(text[start : start + self.longest])
            else:
                left.add(start)
                end = start - 1
                start -= len(self.labels[tokens.pop()])
                state = tokens[-1] if tokens else -1
        return tokens


class TextEncoder:
    """Ids of whole texts under a byte-level vocabulary in the public JSON format."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        ids, characters = model["model"]["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        labels = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for text, i in ids.items():
            labels[i] = text.encode() if text in self.special else bytes(characters[c] for c in text)
        for text, i in self.special.items():
            labels[i] = text.encode()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.automaton = MergeAutomaton(labels, [(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        self.labels = pa.array(labels, pa.binary())
        self.cut_special = re.compile("(" + "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")")
        self.seen: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes | None:
        """The ids of a word, or None if it holds a character without a known class."""
        if not word.isprintable() and any(unicodedata.category(c) == "Cn" for c in word):
            return None
        ids = array("i", self.automaton.encode(word.encode())).tobytes()
        if len(word) <= 64:
            if len(self.seen) >= CACHED_WORDS:
                self.seen.clear()
            self.seen[word] = ids
        return ids

    def _split_otherwise(self, text: str) -> bytes:
        """Characters that Unicode had not assigned when the tokenizer was built may have
        become letters since, so texts with them are split by the tokenizer's own rule."""
        spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return b"".join(np.array(self.automaton.encode(text[a:b].encode()), "<i4").tobytes() for _, (a, b) in spans)

    def _ordinary(self, text: str) -> bytes:
        seen, out = self.seen, []
        for word in SPLIT.findall(text):
            ids = seen.get(word) or self._word(word)
            if ids is None:
                return self._split_otherwise(text)
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str, special: bool = True) -> bytes:
        """Little-endian 32-bit ids. The names of special tokens inside the text are these
        tokens, or ordinary text if ``special`` is false."""
        if not special or not self.special or not any(t in text for t in self.special):
            return self._ordinary(text)
        parts = self.cut_special.split(text)
        return b"".join(np.array([self.special[p]], "<i4").tobytes() if i % 2 else self._ordinary(p) for i, p in enumerate(parts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text that the labels of each list of ids spell. Bytes that are no UTF-8 become
        U+FFFD."""
        spelled = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.labels.take(ids.values)), b"")
        try:
            return spelled.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.as_py().decode("utf-8", "replace") for t in spelled], pa.string())


#: The encoder of this worker process with its cache of words, by vocabulary.
_encoders: dict[int, TextEncoder] = {}


def encoder_for(key: int, definition) -> TextEncoder:
    """One encoder a worker, kept from task to task; ``definition`` is a broadcast."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition.value)
    return _encoders[key]


def read_vocabulary(spark: SparkSession, tokenizer_file: str):
    """The key and the broadcast text of a vocabulary file on the driver's machine."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    return crc32(definition.encode()), spark.sparkContext.broadcast(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (a list of token ids) of every document. Null and empty texts
    have no ids; repeated rows and ids keep their rows."""
    prepare_workers(docs.sparkSession)
    key, definition = read_vocabulary(docs.sparkSession, tokenizer_file)

    def encode(batches):
        encoder = encoder_for(key, definition)
        for batch in batches:
            ids = [encoder.encode(t) if t else b"" for t in batch["text"].to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids spell."""
    prepare_workers(encoded.sparkSession)
    key, definition = read_vocabulary(encoded.sparkSession, tokenizer_file)

    def decode(batches):
        encoder = encoder_for(key, definition)
        for batch in batches:
            yield batch.append_column("text", encoder.decode(batch["ids"]))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of tokens of every document, with digests of its ids and of the text
    decoded from them. ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), file), file)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
