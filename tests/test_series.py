import csv
import datetime as dt
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import concat, lit

from emberline import storage
from emberline.operators import panels, series, window_math
from emberline.operators.series import Series
from emberline.session import setting
from emberline.sources.wide_csv import export_wide, read_wide
from tests.support import assert_rows

PANEL = panels.Panel("basket", "name", "day", "v")


def _date_from_offset(number):
    return dt.date(2024, 1, 1) + dt.timedelta(int(number))


def _nan_to_none(rows):
    return [tuple(None if pd.isna(value) else value for value in row) for row in rows]


@pytest.fixture(scope="module")
def walk():
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            "k": ["long"] * 90 + ["short"] * 3,
            "n": [*range(90), 0, 1, 2],
            "v": rng.uniform(1, 2, 93),
        }
    )
    return pdf.assign(day=pdf.n.map(_date_from_offset), v=pdf.v.mask(pdf.n == 40))


@pytest.fixture(
    params=[Series(["k"], ["day"]), Series(["k"], ["n"], block_rows=4)],
    ids=["daily", "in blocks"],
)
def layout(request):
    return request.param


def test_returns_and_moving_averages_match_pandas(spark, walk, layout):
    df = spark.createDataFrame(walk)
    grouped_values = walk.groupby("k").v
    ratio = walk.v / grouped_values.shift()
    assert_rows(
        series.with_returns(df, layout, "v"),
        _nan_to_none(walk.assign(a=ratio - 1, b=np.log(ratio)).values),
    )
    expected_means = walk.assign(
        **{
            str(size): grouped_values.rolling(size).mean().droplevel(0)
            for size in (1, 3, 10, 23)
        }
    )
    assert_rows(
        series.with_moving_averages(df, layout, "v", (1, 3, 10, 23)),
        _nan_to_none(expected_means.values),
    )


def test_rolling_apply_windows_span_arrow_batches(spark, walk, layout):
    window_func = window_math.wrap_single_window_function(
        lambda window: {"spread": window.v.max() - window.v.min(), "first": window.n[0]}
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        result = series.rolling_apply(
            spark.createDataFrame(walk),
            layout,
            ["n", "v"],
            7,
            window_func,
            "spread double, first int",
        )
        rows = result.select("n", "spread", "first").collect()
    assert_rows(
        rows,
        [
            (n, walk.v[n - 6 : n + 1].max() - walk.v[n - 6 : n + 1].min(), n - 6)
            for n in range(6, 90)
        ],
    )


def test_compounded_path_stays_zero_after_zero_factor(spark, layout):
    factors_df = spark.createDataFrame(
        [("a", n, _date_from_offset(n), f) for n, f in enumerate([1.0, 1.5, 0.0, 2.0])],
        ["k", "n", "day", "f"],
    )
    assert_rows(
        series.with_compounded_path(factors_df, layout, "f", 100.0).select(
            "step", "path_value"
        ),
        enumerate([100.0, 150.0, 0.0, 0.0]),
    )


def test_constant_windows_are_detected_exactly():
    windows = {
        "flat": np.full((1, 90), 0.1),
        "zero": np.zeros((1, 90)),
        "moving": np.arange(90.0)[None],
    }
    assert np.isnan(window_math.correlation("flat", "moving")(windows)["rolling_corr"])
    assert np.isnan(
        list(window_math.least_squares("moving", "flat")(windows).values())
    ).all()
    assert not np.any(
        list(window_math.least_squares("zero", "moving")(windows).values())
    )
    assert not np.any(list(window_math.rolling_statistics("zero")(windows).values()))


@pytest.fixture(scope="module")
def wide():
    """Return one basket with missing values, edge-case names, a constant member and two members with disjoint dates."""
    rng = np.random.default_rng(6)
    names = [
        "a",
        "A",
        'b,"c"',
        "line\nbreak",
        "basket",
        "day",
        "",
        "flat",
        "early",
        "late",
    ]
    pdf = pd.DataFrame(
        rng.normal(size=(25, 10)), map(_date_from_offset, range(25)), names
    ).assign(flat=0.1)
    pdf.loc[_date_from_offset(12) :, "early"] = pdf.loc[
        : _date_from_offset(12), "late"
    ] = np.nan
    return pdf.mask(rng.random(pdf.shape) < 0.15)


@pytest.fixture(scope="module")
def long(spark, wide):
    records = [("x/1", name, day, value) for (day, name), value in wide.stack().items()]
    return spark.createDataFrame(
        [*records, ("", "alone", _date_from_offset(0), 1.0)],
        "basket string, name string, day date, v double",
    )


@pytest.mark.parametrize("block_size", [3, 64])
def test_correlations_match_pandas_for_any_block_size(wide, long, block_size):
    overlap_by_pair = {
        (a, b): pd.DataFrame({"x": wide[a], "y": wide[b]}).dropna()
        for a in wide
        for b in wide
    }
    expected_correlations = [
        (
            "x/1",
            *pair,
            len(overlap),
            None if "flat" in pair else overlap.x.corr(overlap.y),
        )
        for pair, overlap in overlap_by_pair.items()
        if len(overlap)
    ]
    assert_rows(
        panels.member_correlations(long, PANEL, block_size),
        [*expected_correlations, ("", "alone", "alone", 1, None)],
    )
    expected_rolling = [
        ("x/1", a, b, day, value)
        for (a, b), overlap in overlap_by_pair.items()
        if a != b and "flat" not in (a, b)
        for day, value in overlap.x.rolling(5).corr(overlap.y).dropna().items()
    ]
    assert_rows(
        panels.rolling_member_correlations(long, PANEL, 5, block_size), expected_rolling
    )


def test_wide_export_round_trip_is_exact(spark, wide, long, table):
    export_wide(
        long.withColumn("basket", concat("basket", lit("earlier"))), PANEL, table
    )
    output_dir = export_wide(long, PANEL, table)
    expected = [
        ("x/1", day, name, wide.at[day, name]) for day in wide.index for name in wide
    ]
    assert_rows(
        read_wide(spark, table, PANEL),
        _nan_to_none([*expected, ("", _date_from_offset(0), "alone", 1.0)]),
        tolerance=0,
    )
    headers = [
        next(csv.reader(path.open(newline="")))
        for path in Path(storage.resolve_filesystem(output_dir)[1]).glob("*.csv")
    ]
    assert sorted(name for header in headers for name in header[2:]) == sorted(
        [*wide, "alone"]
    )
    assert len(headers) == 2


def test_wide_export_writes_single_header_for_large_basket(spark, table):
    columns = [
        "'b' AS basket",
        "id % 1500 AS name",
        "date_from_unix_date(id DIV 1500) AS day",
        "0.5D AS v",
    ]
    [csv_path] = Path(
        storage.resolve_filesystem(
            export_wide(spark.range(4500).selectExpr(*columns), PANEL, table)
        )[1]
    ).glob("*.csv")
    assert [len(line) for line in csv.reader(csv_path.open(newline=""))] == [1502] * 4


def test_selected_pair_correlations_match_all_pairs_result(spark, long):
    selected_pairs = [
        ("x/1", "a", "A"),
        ("x/1", "early", "a"),
        ("x/1", "early", "late"),
        ("x/1", "a", "unknown"),
    ] * 2
    pairs_df = spark.createDataFrame(
        selected_pairs, "basket string, name string, comp string"
    )
    expected = panels.member_correlations(long, PANEL).join(
        pairs_df, pairs_df.columns, "left_semi"
    )
    assert_rows(panels.member_correlations(long, PANEL, pairs=pairs_df), expected)
