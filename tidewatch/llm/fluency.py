"""Fluency scores from a masked language model.

A small network predicts every word of a text from the two words on either side; the sum
of the logarithms of these probabilities is the text's masked pseudo-likelihood. The
vocabulary is every word of the corpus. Frequent words have an entry of the network each;
the others share entries by their ending, and their part of an entry's probability follows
from their count, which Spark joins in. Every task trains a copy of the network on its own
documents and the copies are averaged, so the model learns from every word.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import astuple, dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import textarrays as ta
from tidewatch.llm.workers import prepare_workers
from tidewatch.session import materialize

BASE = 32  # an entry is a number of two digits in this base; the network predicts one after the other
SIZE = BASE * BASE
FREQUENT = 800  # words with an entry of their own
ENDINGS = SIZE - FREQUENT - 1  # all other words, by their last two letters; the last entry is the world outside the text
AROUND = (-2, -1, 1, 2)
HIDDEN = 24
STEP = 2048  # words per training step
TOGETHER = 64  # networks that are added up in one piece


def _softmax(z: np.ndarray) -> np.ndarray:
    z -= z.max(1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(1, keepdims=True)
    return z


def _digits(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """Both digits of entries that are sorted by the first, and where each first digit lies."""
    a, b = np.divmod(entries, BASE)
    cuts = np.searchsorted(a, np.arange(BASE + 1))
    return a, b, [(d, s, e) for d, (s, e) in enumerate(zip(cuts[:-1], cuts[1:])) if s < e]


@dataclass
class Network:
    context: np.ndarray  # position x entry x hidden
    first: np.ndarray  # hidden and a constant x first digit
    second: np.ndarray  # first digit x hidden and a constant x second digit

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in astuple(self)])

    @staticmethod
    def of(flat: np.ndarray) -> Network:
        shapes = [(len(AROUND), SIZE, HIDDEN), (HIDDEN + 1, BASE), (BASE, HIDDEN + 1, BASE)]
        ends = np.cumsum([0] + [int(np.prod(s)) for s in shapes])
        return Network(*(flat[a:b].reshape(s).astype(np.float32) for a, b, s in zip(ends, ends[1:], shapes)))

    @staticmethod
    def new(seed: int = 3) -> Network:
        size = len(AROUND) * SIZE * HIDDEN + (HIDDEN + 1) * BASE * (BASE + 1)
        return Network.of(np.random.default_rng(seed).normal(0, 0.1, size))

    def hidden(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        out = np.ones((len(at), HIDDEN + 1), np.float32)
        total = self.context[0][ids[at + AROUND[0]]]
        for table, k in zip(self.context[1:], AROUND[1:]):
            total += table[ids[at + k]]
        np.tanh(total, out=out[:, :-1])
        return out

    def log_probabilities(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of the entries at positions ``at``, given their surroundings."""
        out = np.empty(len(at), np.float32)
        for start in range(0, len(at), 16384):
            order = start + np.argsort((ids[at[start : start + 16384]] // BASE).astype(np.int16), kind="stable")
            own = at[order]
            h, row = self.hidden(ids, own), np.arange(len(own))
            a, b, parts = _digits(ids[own])
            z, y = h @ self.first, np.empty((len(own), BASE), np.float32)
            for d, s, e in parts:
                np.matmul(h[s:e], self.second[d], out=y[s:e])
            total = np.zeros(len(own), np.float32)
            for logits, chosen in ((z, a), (y, b)):
                logits -= logits.max(1, keepdims=True)
                total += logits[row, chosen] - np.log(np.exp(logits).sum(1))
            out[order] = total
        return out

    def learn(self, ids: np.ndarray, at: np.ndarray, memory: Network, rate: float) -> None:
        """One step of Adagrad on the entries at positions ``at``."""
        at = at[np.argsort((ids[at] // BASE).astype(np.int16), kind="stable")]
        h, row = self.hidden(ids, at), np.arange(len(at))
        a, b, parts = _digits(ids[at])
        z, y = _softmax(h @ self.first), np.empty((len(at), BASE), np.float32)
        for d, s, e in parts:
            np.matmul(h[s:e], self.second[d], out=y[s:e])
        _softmax(y)
        z[row, a] -= 1
        y[row, b] -= 1
        z /= len(at)
        y /= len(at)
        back = z @ self.first.T
        slope = np.zeros_like(self.second)
        for d, s, e in parts:
            back[s:e] += y[s:e] @ self.second[d].T
            slope[d] = h[s:e].T @ y[s:e]
        back = back[:, :-1] * (1 - h[:, :-1] ** 2)
        changes = [(self.first, memory.first, slice(None), h.T @ z), (self.second, memory.second, slice(None), slope)]
        for k, offset in enumerate(AROUND):
            near = ids[at + offset].astype(np.int16)
            order = np.argsort(near, kind="stable")
            near = near[order]
            cut = np.flatnonzero(np.append(True, near[1:] != near[:-1]))
            changes.append((self.context[k], memory.context[k], near[cut], np.add.reduceat(back[order], cut)))
        for weights, squares, where, change in changes:
            squares[where] += change * change
            weights[where] -= rate * change / (np.sqrt(squares[where]) + 1e-6)


class Entries:
    """Numbers for words: frequent ones their own, others that of their ending."""

    def __init__(self, frequent: list[str]):
        self.own = {w: i for i, w in enumerate(frequent)}
        self.ending: dict[str, int] = {}

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[str]]]:
        """Entries of all texts with two outside marks around each, the positions of words,
        the number of words of each text, and its words without an entry of their own."""
        outside, ids, sizes, own, ending, shared = [SIZE - 1] * 2, [SIZE - 1] * 2, [], self.own.get, self.ending, []
        for text in texts:
            words, others = text.split(), []
            sizes.append(len(words))
            for w in words:
                i = own(w)
                if i is None:
                    others.append(w)
                    i = ending.get(w[-2:])
                    if i is None:
                        i = ending[w[-2:]] = FREQUENT + crc32(w[-2:].encode()) % ENDINGS
                ids.append(i)
            ids += outside
            shared.append(others)
        out = np.array(ids, np.int32)
        return out, np.flatnonzero(out != SIZE - 1), np.array(sizes), shared


def count_words(texts: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in a column ``text``, as ``n``, over all rows."""

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(text.split())
                if len(seen) > 500_000:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"])

    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> list[str]:
    """The commonest words, ties in alphabetical order."""
    return [r["word"] for r in counts.orderBy(F.col("n").desc(), "word").limit(most).collect()]


def shares_of_entries(counts: DataFrame, frequent: list[str]) -> DataFrame:
    """For each ``word`` without an entry of its own, the logarithm of its share of all words
    that use the same entry."""
    own = F.broadcast(counts.sparkSession.createDataFrame([(w,) for w in frequent], "word string"))
    rest = counts.join(own, "word", "left_anti").withColumn("entry", F.crc32(F.encode(F.right("word", F.lit(2)), "UTF-8")) % ENDINGS)
    totals = F.broadcast(rest.groupBy("entry").agg(F.sum("n").alias("total")))  # at most ENDINGS rows
    return rest.join(totals, "entry").select("word", F.log(F.col("n") / F.col("total")).alias("share"))


def average(networks: DataFrame) -> Network | None:
    """The mean of the rows' ``weights`` by their words ``n``. They are added up in groups of bounded
    size, level by level; ``part`` numbers them."""

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "weights": [np.sum(rows["weights"].tolist(), axis=0)], "n": [rows["n"].sum()]})

    highest = networks.agg(F.max("part")).first()[0]
    if highest is None:
        return None
    while highest:
        highest //= TOGETHER
        networks = networks.withColumn("part", F.expr(f"part div {TOGETHER}")).groupBy("part").applyInPandas(add_up, "part long, weights array<double>, n long")
    total = networks.first()
    return Network.of(np.array(total["weights"]) / total["n"])


def train_network(texts: DataFrame, frequent: list[str], shares: tuple[float, ...] = (0.1, 1.0), rate: float = 0.1) -> Network:
    """Train on a column ``text``: first on a tenth of the rows, for a common start, then on
    every word of all. In each round every task trains its own copy and the copies are
    averaged, weighted by their words."""
    spark, network = texts.sparkSession, Network.new()
    prepare_workers(spark)
    for share in shares:
        start = spark.sparkContext.broadcast(network.flat())

        def train(batches):
            own, entries = Network.of(start.value), Entries(frequent)
            memory, seen = Network.of(np.full(start.value.shape, 1e-4)), 0
            for batch in batches:
                rows = batch["text"].tolist()
                for a, b in ta.blocks(rows):
                    ids, at, _, _ = entries.of(rows[a:b])
                    for k in range(0, len(at), STEP):
                        own.learn(ids, at[k : k + STEP], memory, rate)
                    seen += len(at)
            if seen:
                yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "weights": [own.flat() * np.float64(seen)], "n": [seen]})

        chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1000)) < 1000 * share)
        network = average(materialize(chosen.mapInPandas(train, "part long, weights array<double>, n long"), "networks")) or network
    return network


def fluency(spark: SparkSession, network: Network, frequent: list[str], text: Column) -> Column:
    """A struct of the summed log-probability of the entries of all words, the number of
    words, and the words that share their entry with others. Null and empty texts have no
    words and a sum of 0."""
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast((network.flat(), frequent))

    @F.pandas_udf("log_likelihood double, n_words long, others array<string>")
    def score(texts: pd.Series) -> pd.DataFrame:
        net, entries = Network.of(shared.value[0]), Entries(shared.value[1])
        rows, sums, sizes, others = [t or "" for t in texts], [], [], []
        for a, b in ta.blocks(rows):
            ids, at, n, rare = entries.of(rows[a:b])
            total = np.concatenate([[0.0], np.cumsum(net.log_probabilities(ids, at), dtype=np.float64)])
            ends = np.cumsum(n)
            sums.append(total[ends] - total[ends - n])
            sizes.append(n)
            others += rare
        return pd.DataFrame({"log_likelihood": np.concatenate(sums or [[]]), "n_words": np.concatenate(sizes or [[]]).astype(np.int64), "others": others})

    return score.asNondeterministic()(text)


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``log_likelihood``, ``n_words`` and ``per_word`` (null without words) of every row,
    under a model of all rows. Repeated rows are scored alike; null and empty texts have no
    words and a likelihood of 0."""
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select("text").where("text IS NOT NULL")
    counts = materialize(count_words(texts), "word-counts")
    frequent = frequent_words(counts)
    network = train_network(texts, frequent)
    found = docs.select("doc_id", fluency(spark, network, frequent, F.col("text")).alias("r")).select("doc_id", "r.*")
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), "entry-scores")
    words = found.select("row", F.explode("others").alias("word"))
    within = words.join(shares_of_entries(counts, frequent), "word").groupBy("row").agg(F.sum("share").alias("within"))
    total = F.col("log_likelihood") + F.coalesce("within", F.lit(0.0))
    scored = found.drop("others").join(within, "row", "left").select("doc_id", total.alias("log_likelihood"), "n_words")
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's masked pseudo-likelihood under a model of the whole corpus, as a sum
    and per word (null without words)."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
