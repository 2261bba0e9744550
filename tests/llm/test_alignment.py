"""Token alignment against pairs of tokens compared one by one."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tidewatch.llm import alignment, merges

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE, PIECE_FILE = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def spelled(text, full, model, labels):
    """(id, start, end) of both sides' tokens, or nothing if a side spells another text."""
    sides = [full.encode(" " + text, add_special_tokens=False).ids, model.encode(text)] if text else [[], []]
    pieces = [model.id_to_piece(i) for i in sides[1]]
    names = [[labels[i] for i in sides[0]], [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(sides[1], pieces)]]
    if any(b"".join(n) != (" " + text if text else "").encode() for n in names):
        return [], []
    return [[(i, int(e) - len(n), int(e)) for i, n, e in zip(ids, own, np.cumsum([len(n) for n in own]))] for ids, own in zip(sides, names)]


def test_groups_and_counts(spark, corpus):
    full, model = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    full.encode_special_tokens = True
    labels = merges.TextEncoder(open(BYTE_FILE, encoding="utf-8").read()).automaton.labels
    rng = random.Random(9)
    words = ["the", "Übermut", "日本", "🙂", "<|endoftext|>", "<s>", "<0x41>", "  ", "\n", "unbelievable", "2026", "x▁y", "año", "don't", "\t", "e", "ﬁ"]
    texts = ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(0, 8))) for _ in range(300)]
    docs = spark.createDataFrame([(i % 250, t) for i, t in enumerate([*texts, None, "", " "])], "doc_id long, text string").union(corpus.select("doc_id", "text")).repartition(3)
    rows = docs.collect()
    tokens = [spelled(r.text or "", full, model, labels) for r in rows]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] if len(a) < 5_000 else None for a, b in tokens]
    keep = [i for i, found in enumerate(links) if found is not None]  # the quadratic check is for short texts
    count = Counter(pair for i in keep for pair in set(links[i]))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    want = []
    for k in keep:
        (a, b), own = tokens[k], links[k]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts))
        want.append((rows[k].doc_id, len(a), len(b), len(cuts), len(own), groups, sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own)))
    short = spark.createDataFrame([(rows[k].doc_id, rows[k].text) for k in keep], "doc_id long, text string").repartition(3)
    got = alignment.with_link_counts(alignment.token_groups(short, BYTE_FILE, PIECE_FILE))
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert sum(r[1] > 0 for r in want) > 100
    assert alignment.with_link_counts(alignment.token_groups(docs.limit(0), BYTE_FILE, PIECE_FILE)).count() == 0


def test_chains_end_at_common_bounds():
    """Tokens that never end alike until the last byte form one component."""
    a, b = np.arange(2, 4001, 2), np.append(np.arange(1, 4000, 2), 4000)
    assert set(alignment.component_ends(a, b).tolist()) == {len(b) - 1}
    left, right = alignment.overlaps(a, b)
    assert len(left) == len(a) + len(b) - 1 and (np.diff(left) + np.diff(right) == 1).all()
