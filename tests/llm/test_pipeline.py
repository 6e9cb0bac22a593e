"""What each stage of the corpus pipeline does to a small made-up corpus."""

import random

import pytest

import corpus_pipeline
from critiq.llm import bpe_codec
from critiq.llm.vocab import tokenizer_file


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(3)
    text = lambda: " ".join(f"w{pick.randrange(2000)}" for _ in range(60)) + "."
    texts = {i: text() for i in range(40)}
    texts |= {40: texts[1], 41: texts[2] + " end", 42: "short", 43: None, 44: texts[3] + " mail ann.lee@example.org"}
    rows = [(i, t, "en" if i % 3 else "de", f"s/{i % 2}", len(t or ""), i) for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, whole int")
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_stages_in_turn(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage = lambda name, rows: dict(corpus_pipeline.STAGES)[name](spark, rows, folder)
    good = stage("quality", docs)
    assert _ids(good) == [*range(42), 44] and good.columns == docs.columns
    single = stage("near_duplicates", good)
    assert _ids(single) == list(range(40)) and single.columns == docs.columns
    private = stage("personal_data", good)
    text = {r.doc_id: r.text for r in private.collect()}
    assert "ann.lee" not in text[44] and text[44].endswith("@example.org")
    assert all(text[r.doc_id] == r.text for r in good.collect() if r.doc_id != 44)
    mixed = stage("mixture", single)
    assert mixed.columns == docs.columns and set(_ids(mixed)) <= set(range(40)) and mixed.count() > 30
    tokens = stage("tokens", single)
    back = bpe_codec.decode_ids(tokens, tokenizer_file("byte_bpe_50k.json"))
    assert {r.doc_id: r.text for r in back.collect()} == {r.doc_id: r.text for r in single.collect()}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, folder, name):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert dict(corpus_pipeline.STAGES)[name](spark, none, folder).collect() == []
