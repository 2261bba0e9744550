"""Which tokens of two tokenizers stand for the same bytes of a text.

Tokens of both sides that overlap form a graph whose components are the smallest stretches
that both tokenizers end alike. Every token points to the token that reaches farthest among
those it overlaps; replacing each pointer by the pointer of its target, again and again,
leads all tokens of a component to its last one.

How often two tokens meet is counted over the whole corpus. Texts are handled in blocks of
bounded size: a block asks once for the counts of the pairs it holds, however often they
occur in it.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm import textarrays as ta
from tidewatch.llm.merges import encoder_for, read_vocabulary
from tidewatch.llm.workers import prepare_workers
from tidewatch.session import materialize

SPACE = "▁"
BLOCK_CHARS = 1 << 21
#: The second tokenizer of this worker process with its pieces as bytes.
_pieces: dict[int, tuple] = {}


def piece_model(shared) -> tuple:
    """The SentencePiece model of a broadcast and the bytes of its pieces, kept by the worker."""
    import sentencepiece

    key = hash(shared.value)
    if key not in _pieces:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        labels = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        _pieces.clear()
        _pieces[key] = model, pa.array(labels, pa.binary())
    return _pieces[key]


def lists_of(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def component_ends(a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """For all tokens of ``a`` and then of ``b``, given where they end in the same bytes: the
    number of the ``b`` token that ends its component."""
    to_b = np.searchsorted(b_end, a_end)  # the token that holds the last byte reaches farthest
    to_a = np.searchsorted(a_end, b_end)
    own = len(a_end) + np.arange(len(b_end))
    last = np.concatenate([len(a_end) + to_b, np.where(a_end[to_a] == b_end, own, to_a)])
    while True:
        farther = last[last]
        if np.array_equal(farther, last):
            return last - len(a_end)
        last = farther


def overlaps(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an ``a`` and a ``b`` token that share a byte, by position."""
    first = np.searchsorted(b_end, np.concatenate([[0], a_end[:-1]]), "right")
    count = np.searchsorted(b_end, a_end) - first + 1
    a = np.repeat(np.arange(len(a_end)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + first[a]


class GroupWriter:
    """Writes groups of ids as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size: int):
        self.size = size
        self.words = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(size)])

    def write(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> pa.Array:
        """One text per document; ``group_a`` and ``group_b`` number the groups of all documents."""
        groups = group_b[-1] + 1 if len(group_b) else 0
        upto_a, upto_b = (np.cumsum(np.bincount(g, minlength=groups)) for g in (group_a, group_b))
        words = np.empty(len(a) + len(b), np.int64)
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[upto_a - 1], mark_b[upto_b - 1] = 1, 2
        mark_b[np.cumsum(n_b)[n_b > 0] - 1] = 3
        words[np.arange(len(a)) + np.concatenate([[0], upto_b])[group_a]] = a + mark_a * self.size
        words[np.arange(len(b)) + upto_a[group_b]] = b + mark_b * self.size
        written = self.words.take(pa.array(words))
        ends = np.frombuffer(written.buffers()[1], np.int32, len(words) + 1)
        starts = ends[np.concatenate([[0], np.cumsum(n_a + n_b)])]
        return pa.StringArray.from_buffers(len(n_a), pa.py_buffer(starts.astype(np.int32)), written.buffers()[2])


def align_block(doc_ids: pa.Array, texts: list[str | None], encoder, pieces, writer: GroupWriter, block: int) -> pa.RecordBatch:
    """The rows of ``token_groups`` for one block of documents."""
    model, b_labels = pieces
    spaced = [" " + t if t else "" for t in texts]
    a_ids = [np.frombuffer(encoder.encode(t, special=False), "<i4") for t in spaced]
    b_ids = [np.array(i, np.int32) for i in model.encode([t or "" for t in texts], num_threads=1)]
    # Only texts that both sides spell byte by byte are aligned.
    whole, want = np.ones(len(texts), bool), pa.array([t.encode() for t in spaced], pa.binary())
    for ids, labels in ((a_ids, encoder.labels), (b_ids, b_labels)):
        spelled = lists_of(np.concatenate(ids), [len(i) for i in ids])
        whole &= pc.equal(pc.binary_join(pa.ListArray.from_arrays(spelled.offsets, labels.take(spelled.values)), b""), want).to_numpy(zero_copy_only=False)
    none = np.zeros(0, np.int32)
    a_ids, b_ids = ([i if ok else none for i, ok in zip(ids, whole)] for ids in (a_ids, b_ids))
    n_a, n_b = (np.array([len(i) for i in ids]) for ids in (a_ids, b_ids))
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    a_end, b_end = (np.cumsum(pc.binary_length(labels.take(pa.array(i))).to_numpy()) for i, labels in ((a, encoder.labels), (b, b_labels)))

    ends = component_ends(a_end, b_end)
    number = np.cumsum(ends[len(a) :] == np.arange(len(b))) - 1
    group_a, group_b = number[ends[: len(a)]], number[ends[len(a) :]]
    doc_a = np.repeat(np.arange(len(texts)), n_a)
    link_a, link_b = overlaps(a_end, b_end)
    doc = doc_a[link_a]
    pairs, link = np.unique(a[link_a].astype(np.int64) << 32 | b[link_b], return_inverse=True)
    met = np.unique(link * len(texts) + doc) // len(texts)  # each pair once per document
    n_links = np.bincount(doc, minlength=len(texts))
    n_groups = np.bincount(np.repeat(np.arange(len(texts)), n_b)[ends[len(a) :] == np.arange(len(b))], minlength=len(texts))
    only_first = [len(pairs)] + [0] * (len(texts) - 1)
    return pa.RecordBatch.from_pydict({
        "block": pa.array(np.full(len(texts), block)), "doc_id": doc_ids,
        "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()), "n_groups": pa.array(n_groups, pa.int64()), "n_links": pa.array(n_links, pa.int64()),
        "groups": writer.write(a, b, group_a, group_b, n_a, n_b), "links": lists_of(link.astype(np.int32), n_links),
        "pairs": lists_of(pairs, only_first), "pair_docs": lists_of(np.bincount(met, minlength=len(pairs)).astype(np.int32), only_first),
    })


def token_groups(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The aligned tokens of every text, with a space in front, under a byte-level vocabulary
    (``a``) and a SentencePiece model (``b``).

    Per document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (overlapping pairs) and
    ``groups``, the ids written as ``a1,a2|b1;a3|b2,b3``. Names of special tokens are ordinary
    text. Null and empty texts, and those that a side does not spell exactly, have no tokens.
    For ``with_link_counts``: ``links``, each a place in the list ``pairs`` of the document's
    ``block``, which its first document carries, with the number of documents in ``pair_docs``."""
    spark = docs.sparkSession
    prepare_workers(spark)
    key, definition = read_vocabulary(spark, byte_file)
    with open(piece_file, "rb") as file:
        piece_definition = spark.sparkContext.broadcast(file.read())

    def align(batches):
        encoder, pieces = encoder_for(key, definition), piece_model(piece_definition)
        writer = GroupWriter(max(len(encoder.labels), len(pieces[1])))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].to_pylist()
            for start, end in ta.blocks([t or "" for t in texts], BLOCK_CHARS):
                yield align_block(batch["doc_id"].slice(start, end - start), texts[start:end], encoder, pieces, writer, block)
                block += 1

    schema = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<int>, pairs array<long>, pair_docs array<int>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, schema)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds ``count_sum`` and ``n_best`` to rows of ``token_groups``, which may have lost other
    columns and gained some. The count of a pair of ids is the number of documents in which
    they overlap. ``count_sum`` adds the counts of a document's links; ``n_best`` counts the
    links whose count no other partner of their ``a`` id exceeds."""
    aligned = materialize(aligned, "aligned-tokens")
    asked = aligned.where(F.size("pairs") > 0).select("block", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("place", "own")).select("block", "place", F.col("own.pairs").alias("pair"), F.col("own.pair_docs").alias("docs"))
    counted = asked.groupBy("pair").agg(F.sum("docs").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    answers = asked.join(counted.withColumn("best", F.col("count") == highest), "pair").select(F.col("block").alias("asked_by"), "place", "count", "best")
    kept = [f for f in aligned.schema if f.name not in ("block", "links", "pairs", "pair_docs")]

    def add(rows: pa.Table, answer: pa.Table) -> pa.Table:
        place = answer["place"].to_numpy()
        count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], best[place] = answer["count"].to_numpy(), answer["best"].to_numpy()
        links = rows["links"].combine_chunks()
        at = links.flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])
        out = rows.select([f.name for f in kept])
        for name, weight in (("n_best", best), ("count_sum", count)):
            total = np.concatenate([[0], np.cumsum(weight[at])])[ends]
            out = out.append_column(name, pa.array(np.diff(total)))
        return out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"
    return aligned.drop("pairs", "pair_docs").groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(add, schema)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document under two public vocabularies, how common
    its links are in the corpus, and a digest of its groups (empty without tokens).
    ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = token_groups(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return with_link_counts(groups.withColumn("groups_sha256", digest).drop("groups"))
