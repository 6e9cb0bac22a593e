"""Resampling laws: sizes, draw numbering, determinism and uniformity."""

import collections
import glob
import gzip
import os

from pyspark.sql import functions as F

from critiq.operators import sampling
from critiq.plans import sampling as plans
from critiq.sources.tables import read_table


def _lines(spark, sizes):
    # Made-up lines of given byte lengths (newline excluded), with trailing blanks to trim.
    return spark.createDataFrame([(i, "x" * s + "  ") for i, s in enumerate(sizes)], "line_id long, line string")


def test_ten_byte_lines_reach_targets(spark):
    lines = _lines(spark, [9] * 7)
    out = sampling.resample_draws(lines, targets_mib=(95, 100), unit=1).collect()
    per = collections.Counter(r.target_mib for r in out)
    assert per == {95: 10, 100: 10}


def test_size_laws_and_numbering(spark, scratch):
    sizes = [5, 17, 40, 3, 99, 12, 250, 8]
    lines = _lines(spark, sizes)
    out = sampling.resample_draws(lines, targets_mib=(3, 7), unit=1000, seed=7)
    size_of = dict(enumerate(s + 1 for s in sizes))
    for t in (3, 7):
        rows = sorted((r.draw, r.line_id) for r in out.where(F.col("target_mib") == t).collect())
        assert [d for d, _ in rows] == list(range(len(rows)))
        total = sum(size_of[i] for _, i in rows)
        assert total >= t * 1000
        assert total - size_of[rows[-1][1]] < t * 1000
    again = sampling.resample_draws(lines, targets_mib=(3, 7), unit=1000, seed=7)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    report = sampling.write_datasets(lines, out, scratch + "/datasets").collect()
    assert {r.target_mib for r in report} == {3, 7}
    written = open(next((scratch + "/datasets/target_mib=3/" + f) for f in __import__("os").listdir(scratch + "/datasets/target_mib=3") if f.startswith("part"))).read()
    assert all(set(line) == {"x"} for line in written.splitlines())


def test_draws_are_uniform(spark):
    lines = _lines(spark, [9] * 20)
    out = sampling.resample_draws(lines, targets_mib=(200,), unit=1000, seed=3).collect()
    counts = collections.Counter(r.line_id for r in out)
    n = len(out)
    expected = n / 20
    chi2 = sum((counts.get(i, 0) - expected) ** 2 / expected for i in range(20))
    assert len(counts) == 20 and chi2 < 43.8  # 0.001 critical value, 19 degrees of freedom


def test_datasets_are_written_in_draw_order(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    draws = plans.resample_review_files(spark, folder, targets_mib=(1, 3), out_dir=scratch)
    text = {r.line_id: r.line.rstrip() for r in read_table(spark, folder, "review_lines").collect()}
    report = {r.target_mib: (r.records, r.bytes) for r in spark.read.json(f"{scratch}/report").collect()}
    for target in (1, 3):
        wanted = [text[r.line_id] for r in draws.where(F.col("target_mib") == target).orderBy("draw").collect()]
        files = sorted(glob.glob(f"{scratch}/datasets/target_mib={target}/part-*.gz"))
        found = "".join(gzip.open(name, "rt", encoding="utf-8", newline="\n").read() for name in files)
        assert found == "".join(line + "\n" for line in wanted)
        assert report[target] == (len(wanted), len(found.encode()))
        assert report[target][1] >= target << 20 > report[target][1] - len(wanted[-1].encode()) - 1


def test_tasks_follow_the_bytes_to_write(spark, scratch, monkeypatch):
    monkeypatch.setattr(sampling, "TASK_BYTES", 20_000, raising=False)
    lines = _lines(spark, [99] * 50)
    draws = sampling.resample_draws(lines, targets_mib=(100, 300), unit=1000)
    report = sampling.write_datasets(lines, draws, scratch + "/datasets").collect()
    assert {(r.target_mib, r.records, r.bytes) for r in report} == {(100, 1000, 100_000), (300, 3000, 300_000)}
    sizes = [os.path.getsize(name) for name in glob.glob(f"{scratch}/datasets/target_mib=*/part-*")]
    assert sum(sizes) == 400_000 and max(sizes) <= 40_000
