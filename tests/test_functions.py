import datetime as dt
import math
from statistics import NormalDist

import pandas as pd
import pytest
from pyspark.sql.functions import call_function, col, concat, lit, to_json

from emberline.functions import numeric, temporal, user_code, variant
from emberline.functions.conversion import try_cast_strict, parse_iso_timestamp
from emberline.functions.sql_text import sql_literal
from emberline.session import setting
from tests.support import get_physical_plan

NAN, INF = math.nan, math.inf


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, data_type, cases):
        assert dict(zip(cases, evaluate(expression, data_type, list(cases)))) == cases

    return assert_cases


def test_int_to_date(check):
    valid_cases = {
        20240229: dt.date(2024, 2, 29),
        19991231: dt.date(1999, 12, 31),
        99991231: dt.date(9999, 12, 31),
    }
    invalid_values = [
        20230229,
        20240431,
        20241301,
        20240100,
        20240001,
        2024011,
        0,
        -20240101,
        2**63 - 1,
        None,
    ]
    check(
        temporal.int_to_date("v"), "bigint", valid_cases | dict.fromkeys(invalid_values)
    )


def test_int_to_time_ms(check):
    invalid_values = [-1, 240000000, 96000000, 93060000, 2**63 - 1, None]
    check(
        temporal.int_to_time_ms("v"),
        "bigint",
        {93000250: 34200250, 0: 0, 235959999: 86399999} | dict.fromkeys(invalid_values),
    )


def test_count_month_boundaries_ignores_day_of_month(check):
    cases = {
        dt.date(2024, 1, 31): 1,
        dt.date(2024, 2, 29): 0,
        dt.date(2025, 1, 1): -11,
        None: None,
    }
    check(temporal.count_month_boundaries("v", lit(dt.date(2024, 2, 1))), "date", cases)


def test_add_seconds_ignores_daylight_saving(spark, check):
    with setting(spark, "spark.sql.session.timeZone", "Europe/Stockholm"):
        check(
            temporal.add_seconds(dt.datetime(2023, 3, 26), "v"),
            "int",
            {9000: dt.datetime(2023, 3, 26, 2, 30)},
        )


def test_strict_parsing_returns_null_for_invalid_input(check):
    check(
        try_cast_strict(col("v"), "double"),
        "string",
        {"1.5": 1.5, "-.5e1": -5.0, "1d": None, "0x1p3": None, "n/a": None},
    )
    check(
        try_cast_strict(col("v"), "int"),
        "string",
        {"007": 7, "1.5": None, "3000000000": None},
    )
    check(
        try_cast_strict(col("v"), "decimal(38,0)"),
        "string",
        {"9" * 38: 10**38 - 1, "9" * 39: None, "1.5": None},
    )
    check(
        try_cast_strict(col("v"), "date"),
        "string",
        {"2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None, "2024-2-3": None},
    )
    cases = {
        "2024-03-01T01:33:04.971": dt.datetime(2024, 3, 1, 1, 33, 4, 971000),
        "2024": None,
        "today": None,
    }
    check(parse_iso_timestamp(col("v")), "string", cases)


def test_bucket_labels(check):
    check(
        numeric.bucket_label("v", [0, 10], ["a", "b"]),
        "int",
        {0: "a", 10: "b", 11: None, None: None},
    )
    check(
        numeric.bucket_label("v", [0, 10], ["a", "b"], default="c", inclusive=False),
        "int",
        {0: "b", 10: "c", None: "c"},
    )
    with pytest.raises(ValueError):
        numeric.bucket_label("v", [10, 0], ["a", "b"])


def test_equal_width_bins_clamp_outliers(evaluate):
    values = [-1e308, 0.0, 4.99, 5.0, 10.0, 1e308, NAN, INF, None]
    assert evaluate(numeric.equal_width_bin("v", 0, 10, 2), "double", values) == [
        0,
        0,
        0,
        1,
        1,
        1,
        None,
        None,
        None,
    ]
    assert evaluate(numeric.equal_width_bin("v", 3, 3, 2), "double", [7.0, None]) == [
        0,
        None,
    ]


def test_normal_quantile(evaluate):
    quantiles = evaluate(
        numeric.normal_quantile("v"), "double", [0.0, 1.0, 0.5, 0.975, 1.5, NAN, None]
    )
    assert quantiles[:3] == [-INF, INF, 0.0] and quantiles[4:] == [None] * 3
    assert NormalDist().cdf(quantiles[3]) == pytest.approx(0.975)


def test_normal_quantile_is_accurate_in_all_ranges_without_python_udf(spark):
    probabilities = [1e-300, 1e-12, 1e-5, 0.07, 0.08, 0.3, 0.9, 0.93, 1 - 1e-13]
    quantiles_df = spark.createDataFrame(
        [(p,) for p in probabilities], "p double"
    ).select(numeric.normal_quantile("p"))
    assert [row[0] for row in quantiles_df.collect()] == pytest.approx(
        list(map(NormalDist().inv_cdf, probabilities)), rel=1e-14
    )
    assert "Python" not in get_physical_plan(quantiles_df)


def test_correlation_with_constant_is_null_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).select(
        col("id").cast("double"), (col("id") * 0 + 0.1).alias("flat")
    )
    constant_corr, negated_corr = df.agg(
        numeric.pearson_corr(df.id, df.flat), numeric.pearson_corr(df.id, -df.id)
    ).first()
    assert (
        constant_corr is None
        and negated_corr == pytest.approx(-1)
        and negated_corr >= -1
    )


def test_parse_json_requires_exactly_one_value(check):
    # These malformed inputs are synthetic test data.
    malformed_inputs = [
        '{"a": 1} x',
        "[1] [2]",
        "1, 2",
        "[1]]",
        '{"a": ',
        "",
        "{'a': 1}",
        None,
    ]
    check(
        to_json(variant.parse_json("v")),
        "string",
        {' {"a": [1]}\n': '{"a":[1]}', "null": "null"}
        | dict.fromkeys(malformed_inputs),
    )


def test_json_field_extraction(check):
    parsed = variant.parse_json("v")
    text_cases = {
        '{"a": 12345678901234567890}': "12345678901234567890",
        '{"a": "\\u00f6"}': "ö",
        '{"A": 1}': None,
        "3": None,
    }
    check(variant.extract_text(parsed, "$.a"), "string", text_cases)
    check(
        variant.extract_json(parsed, "$.a"),
        "string",
        {'{"a": null}': None, '{"a": "null"}': '"null"', '{"a": []}': "[]"},
    )
    check(
        variant.count_object_fields(parsed),
        "string",
        {'{"a": 1, "b": null}': 2, "{}": 0, "[1]": None},
    )


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "100%_\n é",
        0.1 + 0.2,
        -1e-300,
        INF,
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(sql_literal, values))}").first())
        == values
    )


def test_registering_function_replaces_existing_definition(spark, check):
    user_code.register_scalar_udf(spark, "shout", lambda text: "old", "string")
    user_code.register_scalar_udf(spark, "shout", lambda text: f"{text}!", "string")
    check(call_function("shout", "v"), "string", {"a": "a!", None: "None!"})
    user_code.register_sql_function(spark, "twice", {"n": "bigint"}, "n")
    user_code.register_sql_function(
        spark, "twice", {"n": "bigint"}, "try_multiply(n, 2)"
    )
    check(call_function("twice", "v"), "bigint", {3: 6, 2**62: None})


def test_frame_udf_limits_batch_size(spark):
    def load_batch_fn():
        return lambda pdf: pd.DataFrame({"size": len(pdf), "value": pdf["n"]})

    frame_udf = user_code.make_frame_udf(
        spark, load_batch_fn, ["n"], "size int, value bigint", max_rows=7
    )
    rows = (
        spark.range(100, numPartitions=2)
        .select("id", frame_udf("id").alias("out"))
        .collect()
    )
    assert max(row.out.size for row in rows) == 7
    assert all(row.id == row.out.value for row in rows)


def test_udf_from_file_snapshots_dependencies_at_load_time(spark, tmp_path, check):
    source_path = tmp_path / "code.py"
    dependency_path = tmp_path / "side.txt"
    source_path.write_text(
        "def tag(value, files):\n    return value and files['side.txt'].decode() + value\n"
    )
    udf_versions = []
    for text in ("1", "2"):
        dependency_path.write_text(text)
        udf_versions.append(
            user_code.load_udf_from_file(
                spark, str(source_path), "tag", "string", [str(dependency_path)]
            )
        )
    check(
        concat(*[udf("v") for udf in udf_versions]), "string", {"x": "1x2x", None: None}
    )
