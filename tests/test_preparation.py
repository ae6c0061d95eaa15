import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import SparseVector

from emberline.ml import steps
from emberline.ml.preparation import Preparation
from emberline.plans import cards
from tests.support import assert_rows


def _make_numeric_df(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "v double")


def _fit_and_transform(step, train_df, test_df):
    return [row[-1] for row in step.fit(train_df).transform(test_df).collect()]


@pytest.mark.parametrize(
    ("step", "varied", "constant"),
    [
        (steps.MeanImputer(["v"]), [7.0, 2.0, 2.0], [7.0, 0.1, 0.1]),
        (steps.StandardScaler(["v"]), [5.0, None, None], [6.9, None, None]),
        (steps.RobustScaler(["v"]), [5.0, None, None], [6.9, None, None]),
        (
            steps.RobustScaler(["v"], rank_error=0.01),
            [3.0, None, None],
            [6.9, None, None],
        ),
        (steps.MinMaxScaler(["v"]), [1.0, None, None], [0.0, None, None]),
    ],
    ids=repr,
)
def test_numeric_steps_apply_fitted_statistics_to_new_data(
    spark, step, varied, constant
):
    test_df = _make_numeric_df(spark, 7.0, None, math.inf)
    assert _fit_and_transform(
        step, _make_numeric_df(spark, 1.0, 3.0, None, math.nan), test_df
    ) == pytest.approx(varied)
    assert _fit_and_transform(
        step, _make_numeric_df(spark, *[0.1] * 30), test_df
    ) == pytest.approx(constant)
    assert _fit_and_transform(step, _make_numeric_df(spark, None), test_df)[1:] == [
        None,
        None,
    ]


def test_mode_imputer_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [(text, None) for text in ("b", "b", "B", "B", None, None, None)],
        "t string, empty string",
    )
    assert steps.ModeImputer(["t", "empty"]).fit(df).values == {"t": "B", "empty": None}


def test_one_hot_uses_unique_column_names_and_handles_unknown_values(spark):
    train_df = spark.createDataFrame(
        [("it's",), ("A",), ("a",), ("a ",), (None,)], "t string"
    )
    test_df = spark.createDataFrame([("it's",), ("a",), ("new",), (None,)], "t string")
    encoded_df = steps.OneHot(["t"]).fit(train_df).transform(test_df)
    assert encoded_df.columns == ["t", "t_ohe_a", "t_ohe_a_1", "t_ohe_a_", "t_ohe_it_s"]
    assert_rows(
        encoded_df,
        [
            ("it's", 0, 0, 0, 1),
            ("a", 0, 1, 0, 0),
            ("new", 0, 0, 0, 0),
            (None, 0, 0, 0, 0),
        ],
    )
    with pytest.raises(Exception, match="Unknown value in t: new"):
        steps.OneHot(["t"], allow_unknown=False).fit(train_df).transform(
            test_df
        ).collect()


def test_high_cardinality_categories_are_encoded_as_sparse_vectors(spark):
    train_df = spark.range(21_000).selectExpr(
        "lpad(id, 5, '0') AS t", "2D AS v", "string(NULL) AS empty"
    )
    fitted = Preparation([steps.OneHot(["t", "empty"]), steps.MeanImputer(["v"])]).fit(
        train_df
    )
    test_records = [("20999", None, None), ("new", 5.0, "x"), (None, 5.0, None)]
    test_df = spark.createDataFrame(test_records, train_df.schema.toNullable())
    vectors = [
        row.features
        for row in fitted.with_vector(test_df, test_df.columns, [test_df.t]).collect()
    ]
    assert (
        vectors
        == [SparseVector(21_001, {20_999: 1, 21_000: 2})]
        + [SparseVector(21_001, {21_000: 5})] * 2
    )


def test_equal_width_and_explicit_binning(spark):
    def make_bigint_df(*values):
        return spark.createDataFrame([(value,) for value in values], "v bigint")

    input_df = make_bigint_df(-1, 0, 1, 2, 3, 4, 48, 49, 50, None)
    expected = [
        "NEVER",
        "NEVER",
        "1-1",
        "2-3",
        "2-3",
        "4-5",
        "48-49",
        "48-49",
        None,
        None,
    ]
    assert (
        _fit_and_transform(
            steps.EqualWidthBinner("v"), make_bigint_df(-1, 49), input_df
        )
        == expected
    )
    assert _fit_and_transform(
        steps.EqualWidthBinner("v"),
        make_bigint_df(10**15, 10**15 + 1),
        make_bigint_df(10**15),
    ) == [f"{10**15}-{10**15}"]
    explicit_buckets = steps.Buckets("v", [0, 10], ["a", "b"], default="c")
    assert _fit_and_transform(
        explicit_buckets, input_df, make_bigint_df(0, 10, 11, None)
    ) == ["a", "b", "c", "c"]


def test_approximate_quartiles_are_within_rank_error(spark, data):
    pdf = cards.card_scale_robust_approx(spark, data).toPandas()
    amounts = pdf.tx_amount.dropna()
    for name, probability in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items():
        assert (amounts < pdf[name][0]).mean() <= probability + 0.001 and (
            amounts <= pdf[name][0]
        ).mean() >= probability - 0.001
    assert np.allclose(
        pdf.amount_scaled,
        (pdf.tx_amount - pdf.q50) / (pdf.q75 - pdf.q25),
        equal_nan=True,
    )


def test_preprocessor_round_trips_as_pipeline_stage(spark, tmp_path):
    df = spark.createDataFrame(
        [(1.0, "x"), (None, "y"), (3.0, None)], "v double, t string"
    )
    preprocessor = Preparation(
        [
            steps.MeanImputer(["v"], "_imp"),
            steps.MinMaxScaler(["v_imp"]),
            steps.OneHot(["t"]),
        ]
    )
    features = ["v_imp", "t_ohe_x", "t_ohe_y"]
    stages = [preprocessor, VectorAssembler(inputCols=features, outputCol="f")]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "saved"))
    loaded = PipelineModel.load(str(tmp_path / "saved"))
    assert loaded.stages[0].output_columns(["v", "t"]) == features
    assert [list(row.f) for row in loaded.transform(df).collect()] == [
        [0, 1, 0],
        [0.5, 0, 1],
        [1, 0, 0],
    ]
