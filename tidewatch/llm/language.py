"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One binary classifier per bit is trained on
hashed character n-grams; a text goes to the language whose codeword has the smallest
loss, each bit weighted by how well its classifier did for that language. A text whose
two nearest codewords are almost equally near is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import textarrays as ta
from tidewatch.llm.workers import prepare_workers

FEATURES = 1 << 12
UNKNOWN = "und"
RESULT = "lang_pred string, score double, ambiguous boolean"


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit, +1 or -1
    weights: np.ndarray  # feature x bit
    bias: np.ndarray
    trust: np.ndarray  # language x bit, rows sum to 1


def ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of hashed 1- to 3-grams within words (lower case, letters only), and
    the number of letters of each text. Square roots damp frequent n-grams."""
    out, letters = np.zeros((len(texts), FEATURES), np.float32), np.zeros(len(texts), np.int64)
    table = ta.char_table("alpha")
    for a, b in ta.blocks(texts):
        codes, starts = ta.code_points([t.lower() for t in texts[a:b]])
        c = np.concatenate([np.zeros(1, np.uint32), np.where(table[codes], codes, np.uint32(0))])
        at = np.flatnonzero(c)
        row = np.searchsorted(starts, at - 1, side="right") - 1
        letters[a:b] = np.bincount(row, minlength=b - a)
        one = c[at] * np.uint32(0x85EBCA6B)
        two = one ^ (c[at + 1] * np.uint32(0xC2B2AE35) + np.uint32(0x27D4EB2F))
        three = two ^ (c[at - 1] * np.uint32(0x9E3779B1) + np.uint32(0x165667B1))
        base = row * FEATURES
        for h in (one, two, three):
            spread = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            out[a:b] += np.bincount(base + (spread >> np.uint32(20)), minlength=(b - a) * FEATURES).reshape(b - a, FEATURES)
    np.sqrt(out, out=out)
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    return out, letters


def codewords(n: int, seed: int = 17) -> np.ndarray:
    """All distinct splits of up to six classes; beyond that the random code, out of 200,
    whose nearest two codewords are farthest apart."""
    if n <= 6:
        columns = range(1, 1 << (n - 1)) if n > 1 else [0]
        return np.array([[1 if i == n - 1 or not k >> i & 1 else -1 for k in columns] for i in range(n)], np.float32)
    rng, bits = np.random.default_rng(seed), 10 * int(np.ceil(np.log2(n)))
    best, apart = None, -1
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.float32), (n, bits))
        code = code[:, np.abs(code.sum(0)) < n]
        near = ((code.shape[1] - code @ code.T) / 2 + np.eye(n) * bits).min()
        if near > apart:
            best, apart = code, near
    return best


def train(x: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 150) -> LanguageModel:
    """Fit one logistic classifier per bit by Adam; languages weigh the same."""
    codes = codewords(len(languages))
    y = codes[labels]
    share = 1 / np.bincount(labels, minlength=len(languages))[labels] / len(languages)
    w, b = np.zeros((x.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        slope = (-y / (1 + np.exp(np.clip(y * (x @ w + b), -30, 30))) * share[:, None]).astype(np.float32)
        grad = x.T @ slope + 1e-6 * w
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
        w -= 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        b -= slope.sum(0)
    right = ((x @ w + b) * y > 0).astype(np.float64)
    trust = np.array([right[labels == k].mean(0) for k in range(len(languages))]) + 1e-3
    return LanguageModel(languages, codes, w, b, trust / trust.sum(1, keepdims=True))


def predict(model: LanguageModel, texts: list[str | None], margin: float) -> pd.DataFrame:
    texts = [t or "" for t in texts]
    languages, scores, unsure = [], [], []
    for a in range(0, len(texts), 512):
        x, letters = ngram_features(texts[a : a + 512])
        if not model.languages:
            letters[:] = 0
        if model.languages:
            f = x @ model.weights + model.bias
            loss = np.logaddexp(0, -f[:, None, :] * model.codes[None])
            loss = (loss * model.trust[None]).sum(2)
            near = np.exp(-3 * (loss - loss.min(1, keepdims=True)))
            near /= near.sum(1, keepdims=True)
            best = near.argmax(1)
            top = near[np.arange(len(near)), best]
            near[np.arange(len(near)), best] = 0
            second = near.max(1)
        for i, n in enumerate(letters):
            languages.append(model.languages[best[i]] if n else UNKNOWN)
            scores.append(float(top[i]) if n else 0.0)
            unsure.append(bool(n) and bool(top[i] - second[i] < margin))
    return pd.DataFrame({"lang_pred": languages, "score": scores, "ambiguous": unsure})


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 1000) -> LanguageModel:
    """Train on about ``per_language`` whole texts of each language, those whose ``key``
    hashes lowest. Rows without text or language are left out; with no row left the
    model knows no language. Only fixed-size feature vectors reach the driver."""
    prepare_workers(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.col(key)).alias("h")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], *[np.zeros((0, 0))] * 4)
    languages = sorted(counts)
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, per_language / counts[k]))])
    picked = rows.where(F.pmod("h", F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def vectors(batches):
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.iloc[a : a + 256]
                x, letters = ngram_features(part["text"].tolist())
                yield pd.DataFrame({"lang": part["lang"], "x": [v.astype(np.float16).tobytes() for v in x]})[letters > 0]

    got = picked.mapInPandas(vectors, "lang string, x binary").toPandas()
    languages = sorted(set(got["lang"]))
    if not languages:
        return LanguageModel([], *[np.zeros((0, 0))] * 4)
    x = np.frombuffer(b"".join(got["x"]), np.float16).reshape(len(got), FEATURES).astype(np.float32)
    return train(x, np.searchsorted(languages, got["lang"].to_numpy(str)), languages)


def language_of(spark: SparkSession, model: LanguageModel, text: Column, margin: float = 0.02) -> Column:
    """A struct of the predicted language, its score (0 to 1) and whether the two nearest
    languages lie within ``margin``. A text that is null or has no letter is ``und``."""
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def identify(texts: pd.Series) -> pd.DataFrame:
        return predict(shared.value, texts.tolist(), margin)

    return identify.asNondeterministic()(text)


def training_rows(docs: DataFrame) -> Column:
    """Three quarters of the documents, chosen by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; ``held_out``
    marks the rest. A document without id is never learnt from and not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(training_rows(docs)))
    return docs.select(
        "doc_id", F.coalesce(~training_rows(docs), F.lit(False)).alias("held_out"), language_of(spark, model, F.col("text")).alias("r")
    ).select("doc_id", "held_out", "r.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in a language that the model tells apart: those without a letter
    and those between two languages go; ``lang`` becomes the prediction."""
    model = fit_languages(docs.where(training_rows(docs)))
    found = docs.withColumn("lang", F.struct(F.col("lang"), language_of(spark, model, F.col("text")).alias("r")))
    kept = found.where((F.col("lang.r.lang_pred") != UNKNOWN) & ~F.col("lang.r.ambiguous"))
    return kept.withColumn("lang", F.col("lang.r.lang_pred"))
