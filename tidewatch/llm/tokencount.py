"""Token counts under a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word; dynamic programming over
the ends of these pieces carries the best score and the number of pieces on that path. Ties
fall as in the tokenizer itself: among equal scores the piece that starts first wins, and
neighbouring unknown characters count as one token.
"""

from __future__ import annotations

import math
import os
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.workers import prepare_workers


SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 600_000
#: The counter of this worker process with its cache of words, by vocabulary.
_counters: dict[int, PieceCounter] = {}


def counter_for(key: int, vocabulary) -> PieceCounter:
    """One counter a worker, kept from task to task; ``vocabulary`` is a broadcast."""
    if key not in _counters:
        _counters.clear()
        _counters[key] = PieceCounter(vocabulary.value)
    return _counters[key]


def unigram_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with log-probabilities by Zipf's law over their ranks;
    the first entry is the unknown piece. Byte and control pieces are left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    total = math.log(sum(1 / (k + 2) for k in range(len(pieces))))
    return [("<unk>", 0.0), *((p, -math.log(k + 2) - total) for k, p in enumerate(pieces))]


class PieceCounter:
    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for i, (piece, score) in enumerate(vocabulary):
            self.automaton.add_word(piece, (len(piece), score, i == 0))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.seen: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces on the best path through ``word``."""
        n = len(word)
        best, count, unknown = [0.0] + [-math.inf] * n, [0] * (n + 1), [False] * (n + 1)
        single, done = [False] * (n + 1), 0

        def settle(at: int) -> None:
            """Where no single-character piece ends, the unknown piece may; it starts last, so
            it must be strictly better."""
            score = best[at - 1] + self.unknown
            if score > best[at]:
                best[at], count[at], unknown[at] = score, count[at - 1] + (not unknown[at - 1]), True

        for end, (length, score, is_unknown) in self.automaton.iter(word):
            end += 1
            while done < end - 1:
                done += 1
                if not single[done]:
                    settle(done)
            start = end - length
            if length == 1:
                single[end] = True
            total = best[start] + score
            if total > best[end]:
                best[end], count[end], unknown[end] = total, count[start] + (not (is_unknown and unknown[start])), is_unknown
        for at in range(done + 1, n + 1):
            if not single[at]:
                settle(at)
        return count[n]

    def count(self, text: str) -> int:
        text = text.replace(" ", SPACE)
        if not text:
            return 0
        total, seen = 0, self.seen
        for word in (text if text[0] == SPACE else SPACE + text).split(SPACE)[1:]:
            n = seen.get(word)
            if n is None:
                if len(seen) >= CACHED_WORDS:
                    seen.clear()
                n = self.count_word(SPACE + word)
                if len(word) <= 64:
                    seen[word] = n
            total += n
        return total


def token_count(spark: SparkSession, vocabulary: list[tuple[str, float]], text: Column) -> Column:
    """The number of tokens of a text; 0 if it is null or empty."""
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    key = crc32(repr(vocabulary).encode())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = counter_for(key, shared)
        return pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return count(text)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens and characters of every document. ``tokenizer_dir`` holds the vocabulary file
    and defaults to the environment's ``TOKENIZER_DIR``."""
    vocabulary = unigram_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", token_count(spark, vocabulary, F.col("text")).alias("n_tokens"), F.coalesce(F.char_length("text"), F.lit(0)).alias("n_characters"))
