"""Equal-width histograms and sentiment bands on hand-worked inputs."""

from critiq.operators.histograms import band_shares, equal_width_histogram


def _values(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "v double")


def test_forty_one_values_match_numpy_counts(spark):
    xs = [round(1.0 + 0.1 * i, 1) for i in range(41)]
    rows = equal_width_histogram(_values(spark, xs), "v").orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 2, 2, 2, 2, 2, 3, 1, 2, 2, 2, 3, 1, 3, 1, 2, 2, 2, 3, 2]
    assert rows[0].bin_lo == 1.0 and abs(rows[-1].bin_hi - 5.0) < 1e-12


def test_constant_values_widen_the_range(spark):
    rows = equal_width_histogram(_values(spark, [5.0] * 19), "v").orderBy("bin").collect()
    assert rows[0].bin_lo == 4.5 and abs(rows[-1].bin_hi - 5.5) < 1e-12
    assert [r.bin for r in rows if r["count"]] == [10] and rows[10]["count"] == 19


def test_no_values_no_rows(spark):
    assert equal_width_histogram(_values(spark, [None, float("nan")]), "v").count() == 0


def test_band_cut_points(spark):
    rows = band_shares(_values(spark, [0.0, 0.39, 0.4, 0.59, 0.6, None, -0.5]), "v").collect()
    got = {r.band: (r["count"], r.pct) for r in rows}
    assert got == {"Negative": (3, 50.0), "Neutral": (2, 33.3), "Positive": (1, 16.7)}
    assert [r.band for r in rows] == ["Negative", "Neutral", "Positive"]
