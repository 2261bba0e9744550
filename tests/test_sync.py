"""Keeping chunks and embeddings in step with a folder. All documents are made up for the tests."""

import os

import pytest
from tidewatch.sources import inputs

BEFORE = {
    "kb/incidents/a.md": "# One\n\ntext", "kb/playbooks/a.md": "# Same name\n\nother folder", "kb/incidents/gone.MD": "x",
    "kb/incidents/with space é.md": "x\r\n\r\ny", "kb/incidents/empty.md": "", "kb/notes/n.md": "no document", "kb/incidents/archive/old.md": "deeper",
    "kb/incidents/long.md": "\n\n".join(["word " * 60] * 9),
}
AFTER = {**BEFORE, "kb/incidents/a.md": "# One\n\ntext ", "kb/incidents/new.md": "n\n\n" + "m" * 900, "kb/playbooks/a.txt": "no", "kb/incidents/empty.md": "﻿now a text"}
del AFTER["kb/incidents/gone.MD"]


def write(folder, files):
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
        with open(f"{folder}/{path}", "wb") as file:
            file.write(text.encode())


def report(rows):
    return {(r.doc_type, r.source_doc): (r.status, r.chunks, r.chunks_embedded) for r in rows.collect()}


def chunks_of(rows):
    return sorted((r.doc_type, r.source_doc, r.chunk_index, r.chunk_text) for r in rows.collect())


def refuse(texts):
    raise AssertionError("nothing is left to embed")


def test_many_small_files_take_few_tasks(spark, scratch):
    write(scratch, {f"kb/incidents/{i}.md": "text" for i in range(2400)})
    docs = inputs.document_folder(spark, scratch)
    assert docs.rdd.getNumPartitions() <= 8 * spark.sparkContext.defaultParallelism + 16
    assert docs.count() == 2400
