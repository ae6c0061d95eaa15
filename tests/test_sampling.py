import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    nullifzero,
    when,
)

from emberline.operators import sampling
from emberline.plans import bank, cards, cards_sql, shop
from tests.support import assert_rows, connect_duckdb, get_physical_plan

SAMPLERS = {
    "fraction": lambda df, seed: sampling.sample_fraction(df, ["id"], 0.25, seed),
    "rows": lambda df, seed: sampling.sample_rows(df, ["id"], 2000, seed),
    "few per group": lambda df, seed: sampling.sample_per_group(
        df, ["id"], ["k"], 500, seed
    ),
    "share per group": lambda df, seed: sampling.sample_fraction_per_group(
        df, ["id"], ["k"], 0.25, seed
    ),
    "split": lambda df, seed: df.where(
        sampling.random_split(["id"], {"a": 3, "b": 1}, seed) == "b"
    ),
    "stratified": lambda df, seed: sampling.stratified_split(
        df, ["id"], ["k"], 0.75, seed
    ).where("split = 'test'"),
}


@pytest.mark.parametrize("name", SAMPLERS)
def test_samples_are_unbiased_and_deterministic_per_seed(spark, name):
    df = spark.range(8000).withColumn("k", nullifzero(col("id") % 4))
    sampled_rows = SAMPLERS[name](df, 1).collect()
    assert_rows(SAMPLERS[name](df.orderBy(desc("id")).repartition(3), 1), sampled_rows)
    ids = {row.id for row in sampled_rows}
    assert len(ids) == len(sampled_rows)
    other_seed_ids = {row.id for row in SAMPLERS[name](df, 2).collect()}
    for id_subset in (range(1000), range(0, 8000, 7), other_seed_ids):
        assert abs(
            len(ids.intersection(id_subset)) - len(id_subset) / 4
        ) < 5 * math.sqrt(len(id_subset) / 4)


@pytest.mark.parametrize("total", [0, 5, 300])
def test_sample_rows_returns_exact_size_or_all_rows(spark, total):
    draw_numbers = [
        row.draw_no
        for row in sampling.sample_rows(spark.range(total), ["id"], 20, 0).collect()
    ]
    assert sorted(draw_numbers) == list(range(1, min(total, 20) + 1))


def test_sample_per_group_supports_large_sample_sizes(spark):
    sampled_df = sampling.sample_per_group(
        spark.range(3000).withColumn("k", col("id") < 10), ["id"], ["k"], 1500, 0
    )
    assert_rows(
        sampled_df.groupBy("k").agg(count_distinct("draw_no"), F.max("draw_no")),
        [(True, 10, 10), (False, 1500, 1500)],
    )


def test_fractional_sample_sizes_round_exactly(spark):
    df = spark.range(100).withColumn("k", lit(1))
    assert (
        sampling.stratified_split(df, ["id"], ["k"], 0.29, 0)
        .where("split = 'train'")
        .count()
        == 29
    )
    assert (
        sampling.sample_fraction_per_group(
            df.where("id < 50"), ["id"], ["k"], 0.33, 0
        ).count()
        == 17
    )


def test_small_group_limit_is_applied_before_shuffle(spark):
    sampled_df = sampling.sample_per_group(
        spark.range(100).withColumn("k", col("id") % 2), ["id"], ["k"], 3, 0
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial",
        get_physical_plan(sampled_df),
        re.DOTALL,
    )


def test_duplicate_rows_get_distinct_copy_numbers(spark):
    df = spark.range(25_003).select(when(col("id") < 3, col("id") % 2).alias("v"))
    counts_df = (
        sampling.with_copy_number(df)
        .groupBy("v")
        .agg(count("*"), count_distinct("copy_no"), F.max("copy_no"))
    )
    assert_rows(counts_df, [(None, 25_000, 25_000, 25_000), (0, 2, 2, 2), (1, 1, 1, 1)])


def test_daily_sample_returns_up_to_three_rows_per_day(spark, rough_data):
    sampled_rows = cards.card_daily_sample(spark, rough_data).collect()
    columns = ["tx_time_days", "transaction_id", "customer_id", "terminal_id"]
    source_rows = (
        connect_duckdb(rough_data)
        .table("card_transactions")
        .select(*columns)
        .fetchall()
    )
    group_sizes = Counter(row[0] for row in source_rows)
    assert_rows(
        [row[:2] for row in sampled_rows],
        [
            (day, n + 1)
            for day, size in group_sizes.items()
            for n in range(min(size, 3))
        ],
    )
    assert {(row[0], *row[2:]) for row in sampled_rows} <= set(source_rows)


def test_incident_sample_returns_33_percent_of_exposed_transactions_per_customer(
    spark, data
):
    matches_sql = f"SELECT DISTINCT customer_id_tx, transaction_id FROM ({cards_sql.CARD_INCIDENT_MATCHES})"
    exposed_transactions = connect_duckdb(data).sql(matches_sql).fetchall()
    group_sizes = Counter(customer for customer, _ in exposed_transactions)
    sampled_rows = cards.card_incident_share_sample(spark, data).collect()
    assert_rows(
        [row[:3] for row in sampled_rows],
        [
            (c, n + 1, size)
            for c, size in group_sizes.items()
            for n in range((33 * size + 50) // 100)
        ],
    )
    assert {(row.customer_id, row.transaction_id) for row in sampled_rows} <= set(
        exposed_transactions
    )


def test_transaction_sample_has_exact_size_and_no_duplicates(spark, data):
    sampled_pdf = cards.card_sample_rows(spark, data).toPandas()
    assert (
        sorted(sampled_pdf.draw_no) == list(range(1, 10_001))
        and sampled_pdf.transaction_id.is_unique
    )


def test_bank_sample_and_splits(spark, rough_data):
    label_counts = Counter(
        row[0]
        for row in connect_duckdb(rough_data)
        .sql("SELECT y FROM bank_contacts")
        .fetchall()
    )
    total = label_counts.total()
    assert abs(
        bank.bank_sample_fraction(spark, rough_data).count() - 0.1 * total
    ) < 1.5 * math.sqrt(total)
    test_count = (
        bank.bank_split_random(spark, rough_data).where("split = 'test'").count()
    )
    assert abs(test_count - 0.2 * total) < 2 * math.sqrt(total)
    strata = bank.bank_split_stratified(spark, rough_data).groupBy(
        "y", "stratum_size", "train_size"
    )
    expected = [
        (label, size, size * 3 // 4, size * 3 // 4, size)
        for label, size in label_counts.items()
    ]
    assert_rows(strata.agg(count_if(col("split") == "train"), count("*")), expected)


def test_random_columns_are_uniform_and_independent(spark, data):
    pdf = shop.shop_random_columns(spark, data).toPandas()
    factor_bin = ((pdf.factor - 0.98) / 0.07 * 6).map(math.floor)
    for values in (pdf.bucket, factor_bin, (pdf.bucket + factor_bin) % 6):
        counts = values.value_counts()
        assert sorted(counts.index) == list(range(6))
        assert (counts - len(pdf) / 6).abs().max() < 2 * math.sqrt(len(pdf))
    assert pdf.token.is_unique and pdf.token.str.fullmatch("[A-Za-z0-9]{10}").all()
    assert len(set("".join(pdf.token))) == 62
