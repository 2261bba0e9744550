"""Packing of documents into training sequences of a fixed number of tokens.

Only the number of pieces of every length decides how well they pack, and there are no
more lengths than tokens in a sequence. So the plan is made from that short table, by the
linear grouping scheme: large lengths are put into groups of equal size and rounded up to
the largest of their group; a linear programme over the few rounded sizes chooses the
combinations that fill sequences best; real pieces take the places; whatever is left goes
where it fits best. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.workers import prepare_workers
from tidewatch.session import materialize

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000
RESCALE = 1 << 40


class WordTokenizer:
    """Token ids as the vocabulary's own tokenizer gives them, through a cache of words.

    A space between two other characters always starts a token, so a text in which white
    space never meets a space is encoded word by word. Words of Latin letters up to 256
    characters take the fast encoder; all others, and texts with a special token's name,
    the tokenizer itself."""

    def __init__(self, definition: str, ranks: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_str(definition)
        pairs = (line.split() for line in ranks.splitlines())
        self.fast = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.seen: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        if len(text) <= 256 and max(text) < "ɐ":
            return np.array(self.fast.encode_ordinary(text), "<u4").tobytes()
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self.seen) >= CACHED_WORDS:
            self.seen.clear()
        self.seen[word] = ids = self._encode(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if not text:
            return b""
        words = text.split(" ")
        plain = all(words[1:-1]) and not any(t in text for t in self.special)
        if not plain or any(w[0].isspace() or w[-1].isspace() for w in words if w) or (len(words) > 1 and not words[-1]):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        seen = self.seen
        out = [self._encode(words[0])] if words[0] else []
        for w in words[1:]:
            out.append(seen.get(w) or self.__missing__(w))
        return b"".join(out)


_tokenizers: dict[int, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``; ``part`` and ``nth``
    number the pieces of one length. A document's ids end with ``end_id``; only longer ones
    are cut, the first piece taking what the full ones leave. Null texts count as empty."""
    from zlib import crc32

    spark = docs.sparkSession
    prepare_workers(spark)
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json")) as a, open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        tokenizer = _tokenizers.get(shared.id) if hasattr(shared, "id") else None
        if tokenizer is None:
            _tokenizers.clear()
            tokenizer = _tokenizers[getattr(shared, "id", 0)] = WordTokenizer(*shared.value)
        part, numbers = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.ids(text or "") + end
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity if not piece else capacity
                    own = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, piece, start, length, crc32(own), part, numbers[length], np.frombuffer(own, "<i4") if with_ids else None))
                    numbers[length] += 1
                    start, piece = start + length, piece + 1
            frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", "ids"])
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame if with_ids else frame.drop(columns="ids")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long" + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, schema)


@dataclass
class Plan:
    """Runs of places: the pieces of ``length`` numbered ``first`` to ``first + count - 1``
    stand at ``offset`` in the sequences from ``sequence`` on, one in each."""

    length: list[int] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    count: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)
    sequences: int = 0


def best_combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 200) -> list[tuple[np.ndarray, float]]:
    """How often to use which combination of ``sizes``, so that all are placed in the fewest
    sequences, fractions allowed: the simplex method, with new combinations found by
    dynamic programming over the capacity. Every step leaves a valid answer, so the search
    may end after ``rounds`` steps."""
    n = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    inverse, use = np.linalg.inv(basis), demand / np.diag(basis)
    for step in range(rounds):
        worth = np.maximum(np.ones(n) @ inverse, 0)
        layers, picks = [np.zeros(capacity + 1)], []
        for _ in range(int(capacity // sizes.min())):
            last, best, pick = layers[-1], layers[-1].copy(), np.full(capacity + 1, -1)
            for i, (size, value) in enumerate(zip(sizes, worth)):
                more = last[: capacity + 1 - size] + value
                better = more > best[size:] + 1e-12
                best[size:][better] = more[better]
                pick[size:][better] = i
            layers.append(best)
            picks.append(pick)
            if not (pick >= 0).any():
                break
        if layers[-1][capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        for pick in reversed(picks):
            if pick[room] >= 0:
                column[pick[room]] += 1
                room -= sizes[pick[room]]
        way = inverse @ column
        ratio = np.where(way > 1e-9, use / np.where(way > 1e-9, way, 1), np.inf)
        out = int(ratio.argmin())
        use = np.maximum(use - ratio[out] * way, 0)
        use[out] = ratio[out]
        basis[:, out] = column
        if step % 50 == 49:
            inverse = np.linalg.inv(basis)
        else:
            row = inverse[out] / way[out]
            inverse -= np.outer(way, row)
            inverse[out] = row
    return [(basis[:, k], float(use[k])) for k in range(n)]


def plan_packing(histogram: dict[int, int], capacity: int, groups: int = 64, small: int | None = None) -> Plan:
    """Places for ``histogram[length]`` pieces of every length. Lengths above ``capacity /
    small`` count as large; by default the border that needs the fewest sequences. The work depends on the capacity, not on the number of pieces."""
    if small is None:
        return min((plan_packing(histogram, capacity, groups, border) for border in (8, 4, 3, 2)), key=lambda p: p.sequences)
    plan, taken = Plan(), dict.fromkeys(histogram, 0)
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of (first sequence, count)
    rooms: list[int] = []

    def release(room: int, sequence: int, count: int) -> None:
        if room and count:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((sequence, count))

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        for name, value in zip(("length", "first", "count", "sequence", "offset"), (length, taken[length], count, sequence, offset)):
            getattr(plan, name).append(value)
        taken[length] += count

    large = [(n, histogram[n]) for n in sorted(histogram, reverse=True) if capacity > n > capacity // small]
    total = sum(c for _, c in large)
    members: list[list[list[int]]] = []  # per group [length, pieces left], longest first
    for length, count in large:
        if not members or sum(c for _, c in members[-1]) >= total / groups:
            members.append([])
        members[-1].append([length, count])
    if members:
        sizes = np.array([g[0][0] for g in members])
        demand = np.array([sum(c for _, c in g) for g in members], float)
        for column, use in best_combinations(sizes, demand, capacity):
            count = int(use + 1e-9)
            if not count:
                continue
            runs = [(plan.sequences, count, 0)]
            plan.sequences += count
            for group in np.repeat(np.arange(len(sizes)), column.astype(int)):
                after = []
                for sequence, left, used in runs:
                    while left and members[group]:
                        length, stock = members[group][0]
                        now = min(left, stock)
                        place(length, now, sequence, used)
                        after.append((sequence, now, used + length))
                        sequence, left = sequence + now, left - now
                        members[group][0][1] -= now
                        if not members[group][0][1]:
                            members[group].pop(0)
                    if left:
                        after.append((sequence, left, used))
                runs = after
            for sequence, left, used in runs:
                release(capacity - used, sequence, left)
    for length in sorted(histogram, reverse=True):
        while left := histogram[length] - taken[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-left // (capacity // length))
                release(capacity, plan.sequences, new)
                plan.sequences += new
                continue
            room = rooms[at]
            sequence, count = free[room].pop()
            if not free[room]:
                del free[room], rooms[at]
            now = min(left, count)
            place(length, now, sequence, capacity - room)
            release(room - length, sequence, now)
            release(room, sequence + now, count - now)
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the rows of ``token_pieces``."""
    spark = pieces.sparkSession
    pieces = materialize(pieces, "token-pieces")
    sizes = pieces.groupBy("part", "length").count()
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_packing(histogram, capacity)
    key = np.array(plan.length, np.int64) * RESCALE + np.array(plan.first, np.int64)
    order = np.argsort(key)
    shared = spark.sparkContext.broadcast((key[order], np.array(plan.sequence, np.int64)[order], np.array(plan.offset, np.int64)[order]))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", "length", F.coalesce(before, F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        keys, sequences, offsets = shared.value
        own = lengths.to_numpy(np.int64) * RESCALE + numbers.to_numpy(np.int64)
        at = np.searchsorted(keys, own, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + own - keys[at], "offset": offsets[at]})

    placed = pieces.join(starts, ["part", "length"]).withColumn("place", look_up(F.col("length"), F.col("nth") + F.col("before")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.*")


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str = "", tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where every piece of every document stands. ``tokenizer_dir`` holds the vocabulary
    files and defaults to the environment's ``TOKENIZER_DIR``."""
    return pack(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
