import re
import tempfile

import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Odd rows, made up for the tests: nulls, empty text, repeated rows and ids, clashing
    column names, one long text."""
    words = [f"word{i}" for i in range(400)]
    base = " ".join(words[:60])
    rows = [
        (1, base, "en"), (2, base, "en"), (2, base, "en"), (3, base.replace("word30", "other"), "en"),
        (4, " ".join(words[100:160]), "en"), (5, None, "de"), (6, "", None), (None, base, "en"), (7, " \t\n", "en"),
        (8, "!!! ???", "en"), (9, " ".join(words[200:230] + words[:20] + words[230:260]), "en"), (10, "x" * 50_000, "en"),
        (2, "the same id with another text", "en"), (11, " ".join(f"a{i % 997}" for i in range(20_000)), "en"),
    ]
    return spark.createDataFrame([(*r, "n", 1) for r in rows], "doc_id long, text string, lang string, node string, text_key int")


@pytest.fixture(scope="session")
def split_words():
    return lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="session")
def scratch_folder():
    return tempfile.mkdtemp(prefix="run-test-")
