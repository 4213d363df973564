"""The stages of the corpus pipeline, one after the other, over small tables.  All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(words))


def write(spark, folder, rows, labels=()):
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("x", prose(99, 40)), ("y", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_all_stages(spark, tmp_path):
    clean = {i: prose(i, 150) for i in range(60)}
    shared = prose(77, 60)
    rows = [*clean.items(), (100, clean[3]), (101, clean[4] + " end"), (5, clean[5]), (None, prose(500, 80)), (200, None)]
    rows += [(102, f"{prose(201, 100)} {shared} {prose(202, 100)}"), (103, f"{prose(203, 100)} {shared} {prose(204, 100)}")]
    rows += [(104, f"{prose(205, 30)} {prose(99, 40)}")] + [(300 + i, "$$$ ### @@@ !!! %%% " * 20 + str(i)) for i in range(20)]
    write(spark, tmp_path, rows, [(i, 1, 0) for i in range(30)] + [(300 + i, 0, 0) for i in range(10)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append(sorted((r.doc_id if r.doc_id is not None else -1) for r in docs.collect()))
    assert not any(i >= 300 for i in kept[0]) and set(clean) | {-1, 100, 101, 102, 103, 104} <= set(kept[0])
    assert set(kept[0]) - set(kept[1]) == {100, 101} and kept[0].count(5) == 2 and kept[1].count(5) == 1
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert shared in texts[102] and shared[8:-8] not in texts[103] and texts[5] == clean[5]
    assert 104 in kept[2] and 104 not in kept[3]
    ids = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()} == ids


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b"), (1, "a b")]])
def test_small_tables(spark, tmp_path, rows):
    write(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() <= len({i for i, _ in rows})
