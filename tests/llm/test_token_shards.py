"""Shards hold every token once, in the seeded order of their sequences."""

import os

import numpy as np
import pytest

from critiq.llm.token_shards import read_shard, slots, write_shards
from critiq.llm.vocab import load_ranks, tokenizer_file

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 4097])
def test_slots_are_a_permutation(total):
    for seed in (0, 5):
        assert sorted(slots(np.arange(total), total, seed)) == list(range(total))


def test_slots_depend_on_the_seed():
    assert list(slots(np.arange(1000), 1000, 1)) != list(slots(np.arange(1000), 1000, 2))


def test_round_trip(spark, scratch):
    texts = {1: "one two three " * 40, 2: "", 3: None, 4: "élan " * 100, 5: "x", None: "no id"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)
    index = write_shards(docs, RANKS, scratch, length=16, per_shard=5, seed=3)
    rows = sorted(index.collect())
    assert [r.slot for r in rows] == list(range(len(rows)))
    assert all(r.shard == r.slot // 5 for r in rows)

    found = [seq for shard in range(rows[-1].shard + 1) for seq in read_shard(scratch, shard, length=16)]
    assert [len(s) for s in found] == [r.n_tokens for r in rows]
    encoding = load_ranks(RANKS)
    wanted = sorted(i for t in texts.values() if t for i in [*encoding.encode_ordinary(t), encoding.n_vocab])
    assert sorted(np.concatenate(found).tolist()) == wanted
    assert {i for r in rows for i in r.doc_ids} == {1, 4, 5, None}
    second = read_shard(scratch, 0, length=16, start=2)
    assert [s.tolist() for s in second] == [s.tolist() for s in found[2:5]]


def test_finished_shards_stay(spark, scratch):
    docs = spark.createDataFrame([(1, "a b c " * 50)], "doc_id long, text string")
    write_shards(docs, RANKS, scratch, length=16, per_shard=100)
    name = os.path.join(scratch, "shard-00000000.bin")
    before = os.stat(name).st_mtime_ns
    write_shards(docs, RANKS, scratch, length=16, per_shard=100)
    assert os.stat(name).st_mtime_ns == before
    assert not [f for f in os.listdir(scratch) if f.startswith(".draft")]


def test_resumed_runs_complete_the_same_shards(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i} " * (5 + i)) for i in range(40)], "doc_id long, text string")
    settings = {"length": 16, "per_shard": 10}
    index = sorted(write_shards(docs.repartition(2), RANKS, scratch, **settings).collect())
    names = sorted(f for f in os.listdir(scratch) if f.startswith("shard-"))
    whole = {name: open(os.path.join(scratch, name), "rb").read() for name in names}
    with open(os.path.join(scratch, names[1]), "wb"):  # as if this shard had not been finished
        pass
    assert sorted(write_shards(docs.repartition(5), RANKS, scratch, **settings).collect()) == index
    assert {name: open(os.path.join(scratch, name), "rb").read() for name in names} == whole


def test_shards_of_other_contents_are_refused(spark, scratch):
    docs = spark.createDataFrame([(1, "a b c " * 50)], "doc_id long, text string")
    write_shards(docs, RANKS, scratch, length=16)
    with pytest.raises(ValueError, match="seed"):
        write_shards(docs, RANKS, scratch, length=16, seed=1)
    with pytest.raises(ValueError, match="texts"):
        write_shards(docs.selectExpr("doc_id", "upper(text) text"), RANKS, scratch, length=16)


def test_nothing_to_write(spark, scratch):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert write_shards(docs, RANKS, scratch).count() == 0
