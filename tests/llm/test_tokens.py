import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tidewatch.llm import nearest, packing, tokencount

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = [" ", "  ", "\n", "a", "the", "'s", "1", "é", "ß.", "don't", "\t", "<|endoftext|>", " of", " ", "日本", "!!", "|", "\r\n", "☃", "▁", "<unk>", "ing"]


def test_ids_as_from_the_tokenizer():
    full = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    with open(f"{FOLDER}/byte_bpe_50k.json") as a, open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as b:
        words = packing.WordTokenizer(a.read(), b.read())
    rng = random.Random(2)
    for _ in range(10_000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(words.ids(text), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids


def test_counts_as_from_the_tokenizer():
    rng = random.Random(3)
    real = tokencount.unigram_vocabulary(f"{FOLDER}/piece_bpe_32k.model")
    tied = [("<unk>", 0.0)] + [(p, -float(rng.randint(1, 3))) for p in sorted({"".join(rng.choice("▁abc") for _ in range(rng.randint(1, 4))) for _ in range(40)})]
    for vocabulary, parts in ((real, PARTS), (tied, list("abcd "))):
        full = Tokenizer(models.Unigram(vocabulary, unk_id=0))
        full.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
        counter = tokencount.PieceCounter(vocabulary)
        for _ in range(5_000):
            text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
            assert counter.count(text) == len(full.encode(text, add_special_tokens=False).ids), text


def test_plans_place_every_piece_once():
    for seed in range(12):
        rng = np.random.default_rng(seed)
        lengths = np.clip(rng.lognormal(6.5, 1, [1, 40, 3000][seed % 3]), 1, 2048).astype(int)
        if seed % 2:
            lengths[: len(lengths) // 3] = 700
        plan = packing.plan_packing(dict(Counter(lengths.tolist())), 2048)
        fill, placed = np.zeros(plan.sequences, int), Counter()
        for length, count, sequence, offset in sorted(zip(plan.length, plan.count, plan.sequence, plan.offset), key=lambda x: x[3]):
            assert (fill[sequence : sequence + count] == offset).all()
            fill[sequence : sequence + count] += length
            placed[length] += count
        assert placed == Counter(lengths.tolist()) and fill.max() <= 2048 and fill.min() > 0
        if not seed % 2:  # many equal lengths may leave gaps that no plan can fill
            assert plan.sequences <= 1.01 * -(-lengths.sum() // 2048) + 1
    assert packing.plan_packing({}, 2048).sequences == 0


def test_packed_rows(spark, corpus):
    full = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    rows = packing.pack_documents(spark, corpus, capacity=256).collect()
    ids = [np.array(full.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4") for r in corpus.collect()]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    want = Counter()
    for own in ids:
        first = len(own) % 256 or 256
        for start, end in zip([0, *range(first, len(own), 256)], [*range(first, len(own), 256), len(own)]):
            want[start, end - start, zlib.crc32(own[start:end].tobytes())] += 1
    assert Counter((r.start, r.length, r.ids_crc32) for r in rows) == want
    assert packing.pack_documents(spark, corpus.limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 1, (600, 8)) * rng.uniform(0.5, 2, (600, 1))
    x[100:300] = x[100]  # a popular vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 8), (702, [float("nan")] * 8), (703, [None] * 8), (None, [1.0] * 8), (5, x[5].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20, enough=10_000).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.rank))
    assert sorted(got) == list(range(0, 600, 20))
    for q, found in got.items():
        score = x @ x[q]
        want = sorted((i for i in range(600) if i != q), key=lambda i: (-round(score[i], 9), i))[:20]
        assert found == [(i, n) for n, i in enumerate(want, 1)]
    assert nearest.nearest_vectors(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0
