"""Personal data in texts: patterns first, then one decision for all of a document.

E-mail addresses, IP addresses, payment cards and phone numbers that are fully written
are found by pattern. A document often repeats one in a form that no pattern takes (a
phone number without its plus sign, a card with dots). Every number-like or address-like
piece of a document is therefore a node of a conditional random field: neighbours in the
text are linked, and so are distant pieces with the same or nearly the same characters
(skip links). Loopy message passing over the whole document then gives linked pieces
consistent labels, and pieces that end up with a label are added to the pattern's spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.workers import prepare_workers


KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
Span = tuple[int, int, int]  # kind, start, end in code points

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match always starts with a whole run of digits, so no start inside a run is tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_PIECE = re.compile(r"(?<![^\s@,;<>()\[\]])[^\s@,;<>()\[\]]{1,64}+@[^\s@,;<>()\[\]]{1,255}+|\+?\(?[0-9]++(?:[ ()./_-]{1,3}+[0-9]++)*+")


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Fully written items, leftmost first and without overlap within a kind. A match that
    fails its test (parts of an address above 255, a card's check digit, the number of
    digits) is dropped and not tried again from a later start."""
    spans = []
    if "@" in text:
        last = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                spans.append((0, start, m.end()))
                last = m.end()
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((3, *m.span()))
    return spans


@dataclass
class Pieces:
    """Nodes of all documents of a batch, in text order, with their links."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    known: np.ndarray  # label of the pattern span that covers the piece, 0 for none
    links: np.ndarray  # pairs of nodes
    skip: np.ndarray  # per link: the same characters far apart (else neighbours)


def piece_features(piece: str) -> list[float]:
    digits = sum(c.isdigit() for c in piece)
    return [1, "@" in piece, digits < 8, 8 <= digits <= 12, 13 <= digits <= 15, 16 <= digits <= 19, digits > 19,
            piece.count(".") == 3, " " in piece or "-" in piece, "(" in piece]


def piece_keys(piece: str) -> list[str]:
    """Pieces with one of these in common are the same or similar: their letters and
    digits alone, and the last nine digits of long numbers."""
    plain = "".join(c for c in piece.casefold() if c.isalnum())
    return [plain, *([plain[-9:]] if plain.isdigit() and len(plain) > 9 else [])] if len(plain) >= 7 else []


def collect_pieces(texts: list[str], spans: list[list[Span]]) -> Pieces:
    owner, start, end, features, known, links, skip = [], [], [], [], [], [], []
    for i, text in enumerate(texts):
        if "@" not in text and not _DIGIT.search(text):
            continue
        cover = sorted((s, e, k + 1) for k, s, e in spans[i])
        at, last, seen = 0, None, {}
        for m in _PIECE.finditer(text):
            s, e = m.span()
            while at < len(cover) and cover[at][1] <= s:
                at += 1
            node = len(owner)
            owner.append(i)
            start.append(s)
            end.append(e)
            features.append(piece_features(m[0]))
            known.append(cover[at][2] if at < len(cover) and cover[at][0] < e else 0)
            if last is not None and s - end[last] <= 40:
                links.append((last, node))
                skip.append(False)
            for key in piece_keys(m[0]):
                if key in seen:
                    links.append((seen[key], node))
                    skip.append(True)
                seen[key] = node
            last = node
    return Pieces(np.array(owner, int), np.array(start, int), np.array(end, int), np.array(features, float).reshape(-1, 10), np.array(known, int), np.array(links, int).reshape(-1, 2), np.array(skip, bool))


@dataclass
class FieldModel:
    """``unary``: feature x label; ``near``, ``same``: label x label, for neighbours and
    for skip links."""

    unary: np.ndarray
    near: np.ndarray
    same: np.ndarray


def agreement(counts: np.ndarray) -> np.ndarray:
    """Log ratio of joint to independent label frequencies, smoothed."""
    joint = (counts + counts.T + 0.5) / (counts + counts.T + 0.5).sum()
    return np.log(joint / np.outer(joint.sum(1), joint.sum(0)))


def fit_field(pieces: pd.DataFrame, near: np.ndarray, same: np.ndarray, steps: int = 200) -> FieldModel:
    """Piecewise training: a softmax over the features of single pieces, and a potential for
    each kind of link from how often its ends share a label. ``pieces``: counts of
    ``features`` (as a tuple) and ``label``."""
    k = len(LABELS)
    w = np.zeros((10, k))
    if len(pieces):
        x, y, n = np.array(pieces["features"].tolist(), float), np.eye(k)[pieces["label"]], pieces["n"].to_numpy(float)
        n = np.sqrt(n) / np.sqrt(n).sum()
        for _ in range(steps):
            p = np.exp(x @ w - (x @ w).max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            w -= 2.0 * (x.T @ ((p - y) * n[:, None]) + 1e-3 * w)
    return FieldModel(w, np.clip(agreement(near), -1, 1), np.clip(agreement(same), -6, 6) + 3 * np.eye(k))


def beliefs(model: FieldModel, pieces: Pieces, rounds: int = 8) -> np.ndarray:
    """Label probabilities by loopy message passing; labels given by a pattern are fixed.
    All links of a batch pass their messages at once, damped by half."""
    own = pieces.features @ model.unary
    own[:, 0] += 2.0  # what no pattern takes is something else unless its links object
    fixed = np.flatnonzero(pieces.known)
    own[fixed] = -30.0
    own[fixed, pieces.known[fixed]] = 0.0
    own -= own.max(1, keepdims=True)
    a, b = np.concatenate([pieces.links, pieces.links[:, ::-1]]).T if len(pieces.links) else np.zeros((2, 0), int)
    pair = np.where(np.tile(pieces.skip, 2)[:, None, None], model.same, model.near)
    back = np.concatenate([np.arange(len(a) // 2, len(a)), np.arange(len(a) // 2)]) if len(a) else a
    messages = np.zeros((len(a), len(LABELS)))
    for _ in range(rounds if len(a) else 0):
        total = own.copy()
        np.add.at(total, b, messages)
        send = (total[a] - messages[back])[:, :, None] + pair
        top = send.max(1)
        new = top + np.log(np.exp(send - top[:, None, :]).sum(1))
        messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
    np.add.at(own, b, messages)
    p = np.exp(own - own.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def find_spans(model: FieldModel, texts: list[str], threshold: float = 0.5) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text, the pattern's spans and those that the field adds. A piece is added
    if a label has at least ``threshold`` of its probability and a link joins it, over any
    number of steps, to a fully written item of that kind."""
    base = [pattern_spans(t) for t in texts]
    pieces = collect_pieces(texts, base)
    added: list[list[Span]] = [[] for _ in texts]
    if len(pieces.owner):
        p = beliefs(model, pieces)
        label = np.where(p.max(1) >= threshold, p.argmax(1), 0)
        joined, pairs = pieces.known > 0, pieces.links[pieces.skip]
        for a, b in [*pairs, *pairs[::-1]]:
            if label[a] == label[b]:
                joined[a] = joined[b] = joined[a] | joined[b]
        for i in np.flatnonzero((label > 0) & joined & (pieces.known == 0)):
            added[pieces.owner[i]].append((int(label[i]) - 1, int(pieces.start[i]), int(pieces.end[i])))
    return zip(base, added)


def train_field(docs: DataFrame, text: str = "text", key: str = "doc_id", about: int = 20_000) -> FieldModel:
    """Learn the field from what the patterns find in about ``about`` whole texts, those
    whose ``key`` hashes lowest. Only counts of feature combinations and of labels at both
    ends of links leave the executors."""
    prepare_workers(docs.sparkSession)
    share = about / max(docs.count(), about)
    sample = docs.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20)).select(F.col(text).alias("text")).where("text IS NOT NULL")

    def counts(batches):
        for batch in batches:
            texts = batch["text"].tolist()
            p = collect_pieces(texts, [pattern_spans(t) for t in texts])
            # A piece without a label that repeats a labelled one has an unknown label.
            a, b = p.links[p.skip].T
            unsure = {*a[p.known[b] > 0].tolist(), *b[p.known[a] > 0].tolist()}
            rows = [("piece", "".join("1" if v else "0" for v in f), int(y), 0) for i, (f, y) in enumerate(zip(p.features, p.known)) if y or i not in unsure]
            for (a, b), far in zip(p.links, p.skip):
                if not far or (p.known[a] and p.known[b]):
                    rows.append(("same" if far else "near", "", int(p.known[a]), int(p.known[b])))
            frame = pd.DataFrame(rows, columns=["what", "features", "label", "other"])
            yield frame.groupby(["what", "features", "label", "other"]).size().reset_index(name="n")

    got = sample.mapInPandas(counts, "what string, features string, label int, other int, n long").groupBy("what", "features", "label", "other").agg(F.sum("n").alias("n")).toPandas()
    got = got.sort_values(["what", "features", "label", "other"])
    links = {}
    for what in ("near", "same"):
        links[what] = np.zeros((len(LABELS),) * 2)
        part = got[got["what"] == what]
        np.add.at(links[what], (part["label"].to_numpy(int), part["other"].to_numpy(int)), part["n"].to_numpy(float))
    pieces = got[got["what"] == "piece"].assign(features=lambda d: [tuple(map(int, f)) for f in d["features"]])
    return fit_field(pieces, links["near"], links["same"])


def joined_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def personal_data(spark: SparkSession, model: FieldModel, text: Column) -> Column:
    """A struct per text: the number of fully written items of each kind, those spans and
    all spans as ``kind:start:end`` lists, and the number of added ones. A null text counts
    as empty and has none."""
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string, n_added long")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for base, added in find_spans(shared.value, [t or "" for t in texts]):
            n = np.bincount([k for k, *_ in base], minlength=4) if base else np.zeros(4, int)
            rows.append((*n.tolist(), joined_spans(base), joined_spans(base + added), len(added)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_spans", "spans", "n_added"])

    return find.asNondeterministic()(text)


def redacted(spark: SparkSession, model: FieldModel, text: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans
    become one replacement, named after the first. Null stays null."""
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        for text, (base, added) in zip(texts, find_spans(shared.value, [t or "" for t in texts])):
            parts, last = [], 0
            for start, end, kind in sorted((s, e, k) for k, s, e in base + added):
                if start >= last:
                    parts += [text[last:start], f"<{KINDS[kind]}>"]
                last = max(last, end)
            out.append(text if text is None else "".join([*parts, text[last:]]))
        return pd.Series(out, dtype=object)

    return redact.asNondeterministic()(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of fully written items, a digest of their
    spans, and all spans with those that the field adds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", personal_data(spark, train_field(docs), F.col("text")).alias("r"))
    return found.select("doc_id", "r.n_email", "r.n_ip", "r.n_card", "r.n_phone", F.sha2(F.col("r.base_spans").cast("binary"), 256).alias("base_sha256"), "r.spans", "r.n_added")


def redact_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their personal data replaced, and ``n_chars`` to match."""
    model = train_field(docs)
    return docs.withColumn("text", redacted(spark, model, F.col("text"))).withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars")))
