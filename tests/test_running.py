import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    first,
    lag,
    last,
    product,
    row_number,
    struct,
    when,
)

from emberline.operators import running
from emberline.operators.quantiles import summarize_distribution
from emberline.session import checkpoint_dataframe
from tests.support import assert_rows, get_physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with a hot key, a null key, many small groups, null and tied sort keys, and null values."""
    choice = random.Random(1).choice
    records = [
        (
            n,
            choice(["hot", "hot", None, f"k{choice(range(40))}"]),
            choice([None, "", "é", "a", "Z"]),
            choice([None, 1.0, -1.0, 1.25]),
        )
        for n in range(600)
    ]
    return checkpoint_dataframe(
        spark.createDataFrame(records, "id int, k string, rank string, v double")
    )


@pytest.mark.parametrize("ranges", [2, 16, 1024])
@pytest.mark.parametrize("keys", [[], ["k"]])
def test_matches_native_window_functions(rows, keys, ranges):
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last("rank"), "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pairs = {
        "number": (running.row_number(), row_number().over(window)),
        "total": (running.running_sum("v"), F.sum("v").over(window)),
        "product": (running.running_product("v"), product("v").over(window)),
        "before": (running.previous("v"), lag("v").over(window)),
        "so_far": (
            running.running_list("v"),
            collect_list(struct("v")).over(window)["v"],
        ),
        "first": (running.first_value("v"), first("v").over(unbounded_window)),
        "last": (running.last_value("v"), last("v").over(unbounded_window)),
        "size": (running.group_size(), count("*").over(unbounded_window)),
        "group_total": (running.group_sum("v"), F.sum("v").over(unbounded_window)),
    }
    result = running.with_running_measures(
        rows,
        {name: pair[0] for name, pair in pairs.items()},
        ["rank", "id"],
        keys,
        ranges=ranges,
    )
    assert_rows(
        result, rows.withColumns({name: pair[1] for name, pair in pairs.items()})
    )


def test_skewed_group_is_split_into_ranges(spark):
    df = spark.range(60_000).withColumn(
        "k", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    row_number_in_range = running.WindowMeasure(
        within=lambda window: row_number().over(window),
        summary=count("*"),
        across=lambda range_summary, _: range_summary,
        combine=lambda _, local_value: local_value,
    )
    assert (
        running.with_running_measures(df, {"n": row_number_in_range}, ["id"], ["k"])
        .agg(F.max("n"))
        .first()[0]
        < 6000
    )


def test_collect_list_window_is_partitioned_by_range(rows):
    result = running.with_running_measures(
        rows, {"so_far": running.running_list("v")}, ["id"], ["k"], ranges=16
    )
    window_nodes = [
        line
        for line in get_physical_plan(result).splitlines()
        if "Window [collect_list" in line
    ]
    assert len(window_nodes) == 1 and "windowspecdefinition(_range" in window_nodes[0]


@pytest.mark.parametrize("size", [0, 1])
def test_handles_empty_and_single_row_input(spark, size):
    assert (
        running.with_running_measures(
            spark.range(size), {"n": running.row_number()}, ["id"]
        ).collect()
        == [(0, 1)] * size
    )


@pytest.mark.parametrize("max_gathered_values", [0, 10_000], ids=["ranked", "gathered"])
def test_quantile_interpolation_matches_numpy(spark, max_gathered_values):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.normal(size=3000),
        "tied": rng.integers(0, 3, 500) * 1.0,
        None: np.array([7.0]),
    }
    records = [
        (key, float(value)) for key, values in groups.items() for value in values
    ]
    records += [("smooth", None), ("tied", float("nan")), ("unusable", float("inf"))]
    probabilities = {"low": 0.0, "p05": 0.05, "median": 0.5, "high": 1.0}
    result = summarize_distribution(
        spark.createDataFrame(records, "k string, v double"),
        "v",
        probabilities,
        ["k"],
        max_gathered_values,
    )
    expected = [
        (
            k,
            len(v),
            v.min(),
            v.mean(),
            v.max(),
            *np.quantile(v, [*probabilities.values()]),
        )
        for k, v in groups.items()
    ]
    assert_rows(result, [*expected, ("unusable", 0, *[None] * 7)])
