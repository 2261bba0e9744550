"""The merge automaton against merges applied one by one and against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidewatch.llm import merges

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [
    " ", "  ", "\n", "\n\n", "\t", "a", "aa", "the", "'s", "'ll", "1", "2026", "é", "ß.", "don't", "<|endoftext|>", "<|endof", " of", "日本", "!!", "|", "\r\n",
    "☃", "ing", "-", "----", "    ", " ", " ", "՘", "\U0001dfd0x", "🙂", "́", "\x00", "ñ", "Straße", "....", "http://", "_", "\x85", "\x1c",
]


def merge_one_by_one(word, steps):
    tokens = list(word)
    for first, second, token in steps:
        i = 0
        while i + 1 < len(tokens):
            if tokens[i] == first and tokens[i + 1] == second:
                tokens[i : i + 2] = [token]
            i += 1
    return tokens


def test_automaton_accepts_what_merging_leaves():
    for seed in range(150):
        rng = random.Random(seed)
        labels, steps = [b"a", b"b", b"c"], []
        for _ in range(rng.randint(1, 25)):
            first, second = rng.randrange(len(labels)), rng.randrange(len(labels))
            if labels[first] + labels[second] not in labels:
                steps.append((first, second, len(labels)))
                labels.append(labels[first] + labels[second])
        automaton = merges.MergeAutomaton(labels, steps)
        for _ in range(60):
            word = [rng.choice([0, 0, 1, 2]) for _ in range(rng.randint(1, 16))]
            assert automaton.encode(bytes(b"abc"[i] for i in word)) == merge_one_by_one(word, steps)


def test_ids_and_texts_as_from_the_library():
    full, own = Tokenizer.from_file(FILE), merges.TextEncoder(open(FILE, encoding="utf-8").read())
    rng = random.Random(5)
    vocabulary = [full.decode([i]) for i in range(0, 50257, 7)]
    for n in range(20_000):
        parts = PARTS if n % 2 else vocabulary
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        want = full.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<i4").tolist() == want, text
    lists = [[rng.randrange(50257) for _ in range(rng.randint(0, 6))] for _ in range(3_000)]
    assert own.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [full.decode(i, skip_special_tokens=False) for i in lists]


def test_documents_come_back_whole(spark, corpus):
    full = Tokenizer.from_file(FILE)
    rows = merges.decode_documents(merges.encode_documents(corpus, FILE), FILE).collect()
    order = lambda r: (r.doc_id is not None, r.doc_id, r.text)
    want = sorted(((r.doc_id, r.text or "") for r in corpus.collect()), key=lambda r: (r[0] is not None, *r))
    assert [(r.doc_id, r.text) for r in sorted(rows, key=order)] == want
    assert all(list(r.ids) == full.encode(r.text, add_special_tokens=False).ids for r in rows)
    assert merges.encode_documents(corpus.limit(0), FILE).count() == 0
