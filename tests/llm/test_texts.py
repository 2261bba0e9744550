import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tidewatch.llm import decontaminate, fluency, language, personal, toxicity


def test_languages_of_held_out_documents(spark, data_root, corpus):
    path = f"{data_root}/sf0.01"
    docs = {r.doc_id: r.lang for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    held = [r for r in language.document_languages(spark, path).collect() if r.held_out]
    assert sum(r.lang_pred == docs[r.doc_id] for r in held) >= 0.95 * len(held) > 0
    model = language.fit_languages(corpus)
    got = corpus.select("text", language.language_of(spark, model, F.col("text")).alias("r")).collect()
    assert all((r.r.lang_pred == "und") == (not re.search("[a-z]", r.text or "")) for r in got)
    assert language.fit_languages(corpus.limit(0)).languages == []
    assert {len(set(map(tuple, language.codewords(n).tolist()))) for n in (2, 4, 9, 30)} == {2, 4, 9, 30}


def test_misspelled_and_quoted_terms():
    automaton = toxicity.build_automaton(["idiot", "scum", "moron"], ["lowei"], frozenset(["moron"]))
    texts = ["you idiot", "you idoit", "an idiots idio idiut", "iidiot", "skum scum", "moro moron", "loweixyz lowe", 'he said "idiot" to us', "idxyt", "", "scvm 1diot", "cum diot xidiot"]
    got = toxicity.term_features(automaton, texts)[:, -3:].astype(int).tolist()
    assert got == [[1, 0, 0], [0, 1, 0], [0, 3, 0], [0, 1, 0], [1, 1, 0], [1, 0, 0], [1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0], [0, 2, 0], [0, 3, 0]]


def test_toxicity_of_held_out_documents(spark, data_root):
    path = f"{data_root}/sf0.1"
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, path).collect() if r.held_out and r.doc_id in toxic]
    caught = [r.predicted for r in rows if toxic[r.doc_id] == 1]
    assert sum(caught) >= 0.85 * len(caught) > 0
    assert sum(r.predicted for r in rows if toxic[r.doc_id] == 0) <= 0.02 * len(rows)


def test_patterns_as_written_plainly():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def plain(text):
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split(".")) or kind == 3 and 8 <= len(digits) <= 15
                        or kind == 2 and 16 <= len(digits) <= 19 and personal.luhn(digits)):
                    yield (kind, *m.span())

    rng = random.Random(1)
    parts = ["1", "2", "0", "25", "4111111111111111", " ", "-", ".", "@", "a", "b.c", "+", "(", "é"]  # made up
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 30)))
        assert personal.pattern_spans(text) == list(plain(text))


def test_repeated_items_get_the_label_of_the_full_one(spark, corpus):
    # All numbers and addresses are made up for the test.
    texts = ["call +1 (974) 555-3436, again 1 974 555 3436; order 98079157628", "card 4111111111111111, later 4111.1111.1111.1111", "order 98079157628 twice 98079157628"]
    model = personal.train_field(corpus)
    found = [[t[s:e] for _, s, e in added] for t, (_, added) in zip(texts, personal.find_spans(model, texts))]
    assert found == [["1 974 555 3436"], ["4111.1111.1111.1111"], []]
    out = personal.redact_documents(spark, spark.createDataFrame([(1, texts[0], 9), (2, None, 9)], "doc_id long, text string, n_chars long"), "").collect()
    assert [r.text for r in out] == ["call <phone>, again <phone>; order 98079157628", None]


def test_benchmark_items_in_another_order(spark, corpus):
    item = [f"b{i}" for i in range(30)]
    docs = corpus.select("doc_id", "text").union(spark.createDataFrame([
        (50, "so " + " ".join(item) + " end"), (51, " ".join(item[15:] + ["x", "y"] + item[:15])), (52, " ".join(item[:12])), (53, " ".join(w.upper() + "," for w in item)),
    ], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (1, " ".join(item))], "item_id long, text string")
    got = {(r.doc_id, r.item_id, round(r.covered, 3), r.tiles) for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert got == {(50, 1, 1.0, 1), (51, 1, 1.0, 2), (53, 1, 1.0, 1)}
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_fluency_prefers_the_order_it_has_seen(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["one two three four", "red green blue black"]) for _ in range(30)) for _ in range(300)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    frequent = fluency.frequent_words(fluency.count_words(rows))
    network = fluency.train_network(rows, frequent)
    test = spark.createDataFrame([(0, "one two three four red green blue black"), (1, "two blue one four green black three red"), (2, ""), (3, None)], "k int, text string")
    got = [r.r for r in test.coalesce(1).select("k", fluency.fluency(spark, network, frequent, F.col("text")).alias("r")).orderBy("k").collect()]
    assert got[0].log_likelihood > got[1].log_likelihood + 3 and got[0].n_words == 8
    assert [(r.log_likelihood, r.n_words) for r in got[2:]] == [(0.0, 0)] * 2


def test_network_learns_and_scores_as_written_plainly():
    rng = random.Random(4)
    network, entries = fluency.Network.new(), fluency.Entries(["a", "b", "c"])
    ids, at, _, shared = entries.of([" ".join(rng.choice("abcdefgh") for _ in range(50)), "", "a d"])
    assert shared[1:] == [[], ["d"]]

    def plain(i):
        h = [math.tanh(sum(float(network.context[k][ids[i + o]][j]) for k, o in enumerate(fluency.AROUND))) for j in range(fluency.HIDDEN)] + [1.0]
        total = 0.0
        for table, digit in ((network.first, ids[i] // fluency.BASE), (network.second[ids[i] // fluency.BASE], ids[i] % fluency.BASE)):
            z = [sum(x * float(w) for x, w in zip(h, column)) for column in table.T]
            total += z[digit] - math.log(sum(map(math.exp, z)))
        return total

    before = network.log_probabilities(ids, at)
    assert before.tolist() == pytest.approx([plain(i) for i in at], abs=1e-4)
    memory = fluency.Network.of(network.flat() * 0 + 1e-4)
    for _ in range(30):
        network.learn(ids, at, memory, 0.1)
    assert network.log_probabilities(ids, at).sum() > before.sum() + 50


def test_rare_words_with_equal_endings_differ(spark):
    # "sing" is commoner than the made-up "xxqzing"; neither has an entry of its own.
    filler = " ".join(f"w{i} w{i}x" for i in range(450))
    texts = [filler] * 12 + ["a sing b"] * 8 + ["a xxqzing b", "a sing b", "", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = {r.doc_id: r for r in fluency.score_documents(docs).collect()}
    assert len(got) == len(texts)
    assert got[21].log_likelihood - got[20].log_likelihood == pytest.approx(math.log(9), abs=1e-4)
    assert [(got[i].log_likelihood, got[i].n_words, got[i].per_word) for i in (22, 23)] == [(0.0, 0, None)] * 2
    assert fluency.score_documents(docs.limit(0)).count() == 0
