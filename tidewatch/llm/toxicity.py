"""Toxicity scores from a lexicon matched with spelling errors and read in context.

The lexicon is learnt from labelled documents: whole words, and stems that any ending may
follow. It becomes a trie; the Levenshtein automaton of every entry is intersected with
that trie and made deterministic, so one table look-up per character finds exact and
misspelled terms. Each match is then weighed by the words around it: a term inside
quotation marks counts as quoted, terms close together strengthen each other.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import textarrays as ta
from tidewatch.llm.workers import prepare_workers
from tidewatch.session import materialize

RESULT = "score double, exact int, misspelled int, quoted int"
QUOTES = "\"“”„«»"
STEM_LETTERS = range(4, 9)
EXACT, FUZZY = 1, 2
MIN_FUZZY = 4
MOST_NEIGHBOURS = 4  # ordinary words one edit from a term that may still be misspelled
#: Weights that hold where labels are too few to say otherwise: bias, exact, misspelled
#: and quoted terms (logarithms of one plus their number), crowding, share of all words.
PRIOR = np.array([-3.0, 6.0, 5.0, 0.5, 1.0, 1.0])


@dataclass
class Automaton:
    """``table[state, letter class]`` is the next state; state 0 is dead, 1 the start.
    ``accept``: what a word that ends there is; ``any_end``: what every word with this
    beginning is (0: nothing, 1: exact, 2: misspelled)."""

    classes: np.ndarray
    table: np.ndarray
    accept: np.ndarray
    any_end: np.ndarray
    misspelled: dict[int, list[str]]  # by final state, the words that are one edit away
    ordinary: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # hashes of words that are one edit away but harmless


def build_automaton(words: list[str], stems: list[str], exact_only: frozenset = frozenset()) -> Automaton:
    """Words of ``MIN_FUZZY`` letters or more, but for those in ``exact_only``, also match
    at one edit (a letter added, left out, changed, or two neighbours swapped); stems match
    exactly."""
    children, ends, stem_ends = [{}], {}, set()
    lenient = [False]  # whether the subtree has a word that may be misspelled
    for entries, is_stem in ((words, False), (stems, True)):
        for entry in entries:
            node = 0
            for letter in entry:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    lenient.append(False)
                node = children[node][letter]
                lenient[node] |= not is_stem and len(entry) >= MIN_FUZZY and entry not in exact_only
            if is_stem:
                stem_ends.add(node)
            else:
                ends[node] = entry
    lenient[0] = any(lenient)
    letters = sorted({c for e in (*words, *stems) for c in e})
    classes = np.zeros(0x110000, np.int16)
    for k, letter in enumerate(letters, 1):
        classes[ord(letter)] = k

    def spread(items: set) -> frozenset:
        """Adds what one left-out letter reaches."""
        more = {(child, 1, "") for node, edits, wait in items if not edits and not wait for child in children[node].values() if lenient[child]}
        return frozenset(items | more)

    def step(state: frozenset, letter: str) -> frozenset:
        out = set()
        for node, edits, wait in state:
            if wait:
                if letter == wait:
                    out.add((node, 1, ""))
                continue
            if letter in children[node]:
                out.add((children[node][letter], edits, ""))
            if edits or not lenient[node]:
                continue
            out.add((node, 1, ""))
            for first, child in children[node].items():
                out.add((child, 1, ""))
                if letter in children[child]:
                    out.add((children[child][letter], 1, first))
        return spread({x for x in out if not x[1] or lenient[x[0]]})

    start = spread({(0, 0, "")})
    number, queue, rows = {frozenset(): 0, start: 1}, [start], {}
    while queue:
        state = queue.pop()
        row = np.zeros(len(letters) + 1, np.int32)
        for k, letter in enumerate(["\0", *letters]):
            after = step(state, letter)
            if after not in number:
                number[after] = len(number)
                queue.append(after)
            row[k] = number[after]
        rows[number[state]] = row
    table = np.zeros((len(number), len(letters) + 1), np.int32)
    accept, any_end = np.zeros(len(number), np.int8), np.zeros(len(number), np.int8)
    misspelled = {}
    for state, k in number.items():
        if k in rows:
            table[k] = rows[k]
        exact = any(n in ends and not e and not w for n, e, w in state)
        fuzzy = [ends[n] for n, e, w in state if n in ends and e and not w and len(ends[n]) >= MIN_FUZZY and ends[n] not in exact_only]
        accept[k] = EXACT if exact else FUZZY if fuzzy else 0
        if fuzzy and not exact:
            misspelled[k] = fuzzy
        any_end[k] = EXACT if any(n in stem_ends and not e and not w for n, e, w in state) else 0
    return Automaton(classes, table, accept, any_end, misspelled)


def match_words(automaton: Automaton, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word: 0, or whether it is an exact or a misspelled term; its last state. All words advance
    together, one letter a step; words that can no longer match drop out."""
    kind = np.zeros(len(starts), np.int8)
    last = np.zeros(len(starts), np.int32)
    alive, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts.copy()
    while len(alive):
        state = automaton.table[state, automaton.classes[codes[at]]]
        at = at + 1
        over = at == ends[alive]
        found = np.maximum(automaton.any_end[state], np.where(over, automaton.accept[state], 0))
        kind[alive], last[alive] = found, state
        go = (state > 0) & ~over & (automaton.any_end[state] == 0)
        alive, state, at = alive[go], state[go], at[go]
    fuzzy = np.flatnonzero(kind == FUZZY)
    if len(fuzzy) and len(automaton.ordinary):
        kind[fuzzy[np.isin(ta.run_hashes(codes, starts[fuzzy], ends[fuzzy]), automaton.ordinary)]] = 0
    return kind, last


def term_features(automaton: Automaton, texts: list[str], window: int = 8) -> np.ndarray:
    """Per text the inputs of the score, then numbers of exact, misspelled, quoted terms.

    A term is quoted if an odd number of quotation marks stands before it in its text and
    another follows within ``window`` times ten characters. Crowding is the largest number
    of unquoted terms within ``window`` words."""
    out = np.zeros((len(texts), len(PRIOR) + 3))
    quotes = np.array([ord(q) for q in QUOTES], np.uint32)
    for a, b in ta.blocks(texts):
        codes, at = ta.code_points([t.lower() for t in texts[a:b]])
        starts, ends = ta.word_bounds(codes, "alnum")
        kind, _ = match_words(automaton, codes, starts, ends)
        hit = np.flatnonzero(kind)
        first = np.searchsorted(starts, at)
        owner = np.searchsorted(at, starts[hit], side="right") - 1
        marks = np.flatnonzero(np.isin(codes, quotes))
        before = np.searchsorted(marks, starts[hit])
        own_before = before - np.searchsorted(marks, at[owner])
        ahead = np.append(marks, len(codes) + 10 * window)[before]
        quoted = (own_before % 2 == 1) & (ahead - starts[hit] <= 10 * window) & (ahead < at[owner + 1])
        n = b - a
        exact, fuzzy, inside = (np.bincount(owner[m], minlength=n) for m in ((kind[hit] == EXACT) & ~quoted, (kind[hit] == FUZZY) & ~quoted, quoted))
        free, free_owner = hit[~quoted], owner[~quoted]
        near = np.searchsorted(free, np.minimum(free + window, first[free_owner + 1]), side="left") - np.arange(len(free))
        crowd = np.zeros(n)
        np.maximum.at(crowd, free_owner, near)
        share = (exact + fuzzy) / np.maximum(np.diff(first), 1)
        out[a:b] = np.column_stack([np.ones(n), np.log1p(exact), np.log1p(fuzzy), np.log1p(inside), np.log1p(np.maximum(crowd - 1, 0)), share, exact, fuzzy, inside])
    return out


def choose_terms(counts: pd.DataFrame, toxic: int, clean: int, most: int) -> tuple[list[str], list[str]]:
    """Words and stems that labelled toxic documents hold far more often than chance:
    the probability of seeing no more clean documents than it did, times the number of
    candidates, stays below 1 in 20. A stem needs three words of its own among the counts.
    ``counts``: term, is_stem, toxic, clean."""
    if not toxic or not len(counts):
        return [], []
    prior = (toxic + 1) / (toxic + clean + 2)
    n, k = counts["toxic"] + counts["clean"], counts["clean"]
    log_p = counts["toxic"] * math.log(prior) + k * np.log((1 - prior) * math.e * n / np.maximum(k, 1))
    good = counts[(log_p < math.log(0.05 / len(counts))) & (counts["toxic"] / toxic > 20 * k / max(clean, 1))]
    members = Counter(word[:size] for word in counts.loc[~counts["is_stem"], "term"] for size in STEM_LETTERS if len(word) > size)
    stems: list[str] = []
    for stem in sorted(good.loc[good["is_stem"], "term"], key=lambda s: (len(s), s)):
        if members[stem] >= 3 and not any(stem.startswith(s) for s in stems):
            stems.append(stem)
    words = good[~good["is_stem"]].sort_values(["toxic", "term"], ascending=[False, True])["term"].head(most)
    return words.tolist(), stems[:most]


def fit_weights(x: np.ndarray, y: np.ndarray, pull: float = 0.5) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards ``PRIOR`` where data say little."""
    w = PRIOR.copy()
    for _ in range(30 if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + pull * (w - PRIOR)
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + pull * np.eye(len(w))
        move = np.linalg.solve(curve, slope)
        w = w - move / max(1.0, np.abs(move).max())
    w[1:3] = np.maximum(w[1:3], PRIOR[1:3] / 2)
    return w


@dataclass
class ToxicityModel:
    words: list[str]
    stems: list[str]
    automaton: Automaton
    weights: np.ndarray


def with_copy_key(sample: DataFrame) -> DataFrame:
    """Adds ``copy_key``: the smallest hash of five neighbouring words of ``text``, or of
    the whole text if it has fewer."""

    @F.pandas_udf("long")
    def copy_key(texts: pd.Series) -> pd.Series:
        keys = []
        for text in texts:
            hashes, owner, *_ = ta.words_of([text.lower()], "alnum")
            _, windows = ta.window_hashes(hashes, owner, min(5, max(len(hashes), 1)))
            keys.append(int(windows.min().view(np.int64)) if len(windows) else 0)
        return pd.Series(keys, dtype="int64")

    return sample.withColumn("copy_key", copy_key("text"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000, most_terms: int = 400) -> ToxicityModel:
    """Learn lexicon and weights from about ``per_class`` labelled documents of either
    class, those whose id hashes lowest. ``labels``: ``doc_id`` and ``toxic`` (0 or 1);
    ids with contradicting or no labels are left out. Without labels nothing is toxic."""
    spark = docs.sparkSession
    prepare_workers(spark)
    clear = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("top")).where("toxic = top").drop("top")
    sizes = {r["toxic"]: r["count"] for r in clear.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_class / max(sizes.get(1, 0), per_class)).otherwise(per_class / max(sizes.get(0, 0), per_class))
    picked = clear.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    # Copies and near copies of one text must not make its words look common: texts that
    # share their smallest hash of five words count once.
    sample = materialize(with_copy_key(sample), "toxicity-sample").dropDuplicates(["copy_key"]).drop("copy_key")

    def count_terms(batches):
        seen: dict[str, list] = {}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {w for w in "".join(c if c.isalnum() else " " for c in text.lower()).split() if 3 <= len(w) <= 40}
                for term in words | {w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n}:
                    seen.setdefault(term, [0, 0])[toxic] += 1
        yield pd.DataFrame([[t, *e] for t, e in seen.items()], columns=["term", "clean", "toxic"])

    table = sample.mapInPandas(count_terms, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = sample.groupBy("toxic").count().collect()
    toxic, clean = (sum(r["count"] for r in totals if r["toxic"] == k) for k in (1, 0))
    # Only terms seen in several toxic and hardly any clean documents can be significant.
    frequent = table.where((F.col("toxic") >= 2) & (F.col("clean") * 20 * toxic <= F.col("toxic") * max(clean, 1))).orderBy(F.col("toxic").desc(), "term").limit(20_000).toPandas()
    frequent["is_stem"] = frequent["term"].str.endswith("*")
    frequent["term"] = frequent["term"].str.rstrip("*")
    words, stems = choose_terms(frequent, toxic, clean, most_terms)
    first = build_automaton(words, stems)

    def near_misses(batches):
        for batch in batches:
            found = []
            for text in batch.loc[batch["toxic"] == 0, "text"]:
                codes, _ = ta.code_points([text.lower()])
                starts, ends = ta.word_bounds(codes, "alnum")
                kind, last = match_words(first, codes, starts, ends)
                fuzzy = kind == FUZZY
                h = ta.run_hashes(codes, starts[fuzzy], ends[fuzzy]).view(np.int64)
                found += set(zip(last[fuzzy].tolist(), h.tolist()))
            yield pd.DataFrame(found, columns=["state", "h"])

    # Words of clean documents are no misspellings. A term with many such neighbours is too
    # close to ordinary language and only counts as written.
    near = sample.mapInPandas(near_misses, "state int, h long").groupBy("state", "h").count().toPandas()
    neighbours = Counter(word for state in near["state"] for word in first.misspelled[state])
    automaton = build_automaton(words, stems, frozenset(w for w, n in neighbours.items() if n > MOST_NEIGHBOURS))
    automaton.ordinary = near.loc[near["count"] > 1, "h"].to_numpy(np.int64).view(np.uint64)

    def features(batches):
        for batch in batches:
            x = term_features(automaton, batch["text"].tolist())
            yield pd.DataFrame({"x": list(x[:, : len(PRIOR)]), "toxic": batch["toxic"]})

    rows = sample.mapInPandas(features, "x array<double>, toxic int").toPandas()
    x = np.array(rows["x"].tolist()).reshape(-1, len(PRIOR))
    return ToxicityModel(words, stems, automaton, fit_weights(x, rows["toxic"].to_numpy(float)))


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """A struct of the score (0 to 1) and the numbers of exact, misspelled and quoted terms
    of a text. Null and empty texts hold no term and get the lowest score."""
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def score(texts: pd.Series) -> pd.DataFrame:
        x = term_features(shared.value.automaton, [t or "" for t in texts])
        n = len(PRIOR)
        p = 1 / (1 + np.exp(-np.clip(x[:, :n] @ shared.value.weights, -30, 30)))
        return pd.DataFrame({"score": p, "exact": x[:, n].astype("int32"), "misspelled": x[:, n + 1].astype("int32"), "quoted": x[:, n + 2].astype("int32")})

    return score.asNondeterministic()(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document. Two thirds of the documents, by the checksum of
    their id, may teach the model; ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_of(spark, model, F.col("text")).alias("r")).select(
        "doc_id", "held_out", "r.score", F.when(F.col("r.score") >= 0.7, 1).otherwise(0).alias("predicted"), "r.exact", "r.misspelled", "r.quoted")
