"""Fill-in-the-middle examples: documents reordered so that a model learns to write a middle.

A text is cut between lines into prefix, middle and suffix, and the parts are put in another
order behind markers. Each batch of texts goes through one chain of Arrow functions: split
into lists of lines, flatten with the row each line came from, number the lines, filter them
by role, rebuild the lists and join them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewatch.llm.workers import prepare_workers

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _remainder(value: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, divisor), divisor))


def _join(*parts) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def cut_lines(text: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """The number n of lines of every text, and its prefix, middle and suffix. ``first`` and
    ``second`` are any whole numbers from 0 on; their remainders by n + 1 are the cuts."""
    pieces = pc.split_pattern(text, "\n")
    row = pc.list_parent_indices(pieces)
    place = pc.subtract(np.arange(len(row)), pc.take(pc.cast(pieces.offsets, pa.int64()), row))
    piece, length = pc.list_flatten(pieces), pc.cast(pc.list_value_length(pieces), pa.int64())
    # What follows the last line feed is a line only if it is not empty.
    lines = pc.if_else(pc.or_(pc.equal(text, ""), pc.ends_with(text, "\n")), pc.subtract(length, 1), length)
    ended = pc.less(place, pc.subtract(pc.take(length, row), 1))
    piece = _join(piece, pc.if_else(ended, "\n", ""))

    choices = pc.add(lines, 1)
    cuts = [_remainder(h, choices) for h in (first, second)]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    role = pc.add(pc.cast(pc.greater_equal(place, pc.take(low, row)), pa.int8()), pc.cast(pc.greater_equal(place, pc.take(high, row)), pa.int8()))
    parts = []
    for number, count in enumerate((low, pc.subtract(high, low), pc.subtract(length, high))):
        offsets = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(piece, pc.equal(role, number))), ""))
    return lines, parts


def reorder_batch(batch: pa.RecordBatch, reordered_percent: int, suffix_first_percent: int) -> pa.RecordBatch:
    """One batch of ``doc_id``, ``text`` and four drawn numbers ``h`` to the columns of ``fill_in_middle``."""
    text = pc.fill_null(batch["text"], "")
    first, second, chance, order = (batch[f"h{i}"] for i in range(1, 5))
    lines, (prefix, middle, suffix) = cut_lines(text, first, second)
    plain = pc.or_(pc.equal(text, ""), pc.greater_equal(_remainder(chance, 100), reordered_percent))
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain = pc.or_(plain, pc.match_substring(text, marker))
    suffix_first = pc.less(_remainder(order, 100), suffix_first_percent)
    moved = pc.if_else(suffix_first, _join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), _join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    none = pa.scalar(None, pa.int64())
    return pa.RecordBatch.from_pydict({
        "doc_id": batch["doc_id"],
        "n": lines,
        "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        "prefix_chars": pc.if_else(plain, none, pc.cast(pc.utf8_length(prefix), pa.int64())),
        "middle_chars": pc.if_else(plain, none, pc.cast(pc.utf8_length(middle), pa.int64())),
        "output": pc.if_else(plain, text, moved),
    })


def restore_text(form: pa.Array, output: pa.Array) -> pa.Array:
    """The texts from which outputs of the given forms were made. The parts of a reordered
    text hold no marker, so the markers alone part them."""
    plain, markers = pc.equal(form, "plain"), [PREFIX, SUFFIX, MIDDLE]
    marked = pc.if_else(plain, "".join(markers), output)
    one, two, middle = (pc.list_element(pc.split_pattern_regex(marked, "|".join(map(re.escape, markers))), i) for i in (1, 2, 3))
    suffix_first = pc.equal(form, "spm")
    return pc.if_else(plain, output, _join(pc.if_else(suffix_first, two, one), middle, pc.if_else(suffix_first, one, two)))


def fill_in_middle(docs: DataFrame, reordered_percent: int = 100, suffix_first_percent: int = 50, seed: int = 7) -> DataFrame:
    """Every document as a training example: ``doc_id``, ``n`` (lines), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` for a text
    left as it is: an empty one, one that holds a marker, or one not drawn. Cuts and forms
    follow from a hash of seed and ``doc_id`` alone, so a rerun gives equal examples and rows
    of one id are treated alike. A null text counts as empty, a null id as an empty one."""
    prepare_workers(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]

    def reorder(batches):
        for batch in batches:
            yield reorder_batch(batch, reordered_percent, suffix_first_percent)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *drawn)
    return rows.mapInArrow(reorder, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def with_restored_text(examples: DataFrame) -> DataFrame:
    """Examples with the column ``restored``, the text rebuilt from ``form`` and ``output``."""
    def restore(batches):
        for batch in batches:
            yield batch.append_column("restored", restore_text(batch["form"], batch["output"]))

    return examples.mapInArrow(restore, StructType([*examples.schema, StructField("restored", StringType())]))


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document's example, with digests of the example and of the
    text restored from it."""
    examples = with_restored_text(fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet")))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
