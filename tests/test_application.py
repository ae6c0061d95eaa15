import datetime as dt
from types import SimpleNamespace

import pytest

from emberline import cli, session, storage
from emberline.plans import campaigns, campaigns_sql, prices, ticks
from emberline.sources.parquet import read_table
from emberline.sources.tables import get_output_table_name
from tests.support import assert_matches_sql, assert_rows, get_physical_plan


def test_cli_writes_job_output(spark, small_data, tmp_path):
    cli.main(
        ["campaign_yearly_spend", small_data, "--output", str(tmp_path / "result")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        campaigns_sql.CAMPAIGN_YEARLY_SPEND,
        small_data,
    )


def test_cli_passes_parameters_to_job(spark, small_data, capsys):
    cli.main(["campaign_recency", small_data, "--set", "as_of=2020-01-01"])
    stdout = capsys.readouterr().out
    assert "LB|" in stdout and "L5|" not in stdout
    with pytest.raises(SystemExit):
        cli.main(["campaign_recency", small_data, "--set", "radius=3"])
    assert "it has: as_of" in capsys.readouterr().err


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in cli.discover_jobs().values())


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_get_recency_class_returns_scalar_or_none(spark, small_data):
    spend_df = read_table(spark, small_data, "campaign_spend")
    as_of = dt.date(2014, 7, 15)
    expected_row = campaigns.compute_recency(spend_df, as_of).first()
    assert (
        campaigns.get_recency_class(
            spend_df, expected_row.campaign, expected_row.channel, as_of
        )
        == expected_row.last_period
    )
    assert (
        campaigns.get_recency_class(
            spend_df, "no such campaign", expected_row.channel, as_of
        )
        is None
    )


def test_predicate_pushdown_and_column_pruning(spark, small_data):
    with session.setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        drift_plan = get_physical_plan(ticks.ticks_drift_volatility(spark, small_data))
        rolling_stats_plan = get_physical_plan(
            prices.prices_rolling_stats(spark, small_data)
        )
    assert "EqualTo(msg_type,0)" in drift_plan and "last_vol" not in drift_plan
    assert (
        "GreaterThan(adjusted,0.0)" in rolling_stats_plan
        and "basket" not in rolling_stats_plan
    )
    assert drift_plan.count("Exchange") == 2
    assert (
        rolling_stats_plan.count("Exchange")
        == get_physical_plan(prices.prices_returns(spark, small_data)).count("Exchange")
        == 1
    )


def test_daily_close_scans_ticks_once_without_sorting(spark, small_data, stored_plans):
    ticks.ticks_daily_close(spark, small_data)
    assert (
        sum("msg_type#" in plan and "HashAggregate" in plan for plan in stored_plans)
        == 1
    )
    assert not any("Sort" in plan for plan in stored_plans)
    ticks_df = read_table(spark, small_data, "ticks")
    priced_trades_df = ticks_df.filter(
        "msg_type = 0 AND security_type = 1 AND abs(last_price) < double('inf')"
    )
    expected_rejects_df = priced_trades_df.join(
        ticks.get_valid_trades(ticks_df), "tick_id", "left_anti"
    )
    assert_rows(
        spark.table(get_output_table_name(spark, "closing_prices_rejects")),
        expected_rejects_df,
    )


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    spark.conf.set("fs.viewfs.mounttable.lake.link./data", tmp_path.as_uri())
    spark.conf.set("fs.defaultFS", "viewfs://lake")
    try:
        assert storage.qualify_path("/data/models") == "viewfs://lake/data/models"
        assert storage.qualify_path("file:/data/models") == "file:/data/models"
    finally:
        spark.conf.unset("fs.defaultFS")
