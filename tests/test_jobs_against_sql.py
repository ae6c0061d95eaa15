"""Check each job that has a reference SQL query against that query, on both clean and dirty data."""

import importlib.util
import json

import pytest

from emberline.cli import discover_jobs
from emberline.plans import semi_structured, semi_structured_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    get_physical_plan,
    disable_broadcast_joins,
)

JOBS = discover_jobs()


def _get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job_name.upper(), None
    )


@pytest.fixture(params=["data", "rough_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", [name for name in JOBS if _get_reference_sql(name)])
def test_job_matches_sql(spark, data_dir, name, stored_plans):
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, _get_reference_sql(name), data_dir)
    plans = "".join([*stored_plans, get_physical_plan(result_df)])
    assert not any(
        operator in plans
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "name",
    [
        "bank_impute_neighbours",
        "card_available_terminals",
        "card_delete_by_incidents",
        "card_fraud_labels",
        "card_incident_matches",
        "card_running_amounts",
        "card_terminals_in_radius",
        "prices_returns_wide_export",
        "shop_status_update",
        "shop_training_dataset",
        "ticks_trade_context",
    ],
)
def test_job_matches_sql_with_broadcast_joins_disabled(spark, rough_data, name):
    with disable_broadcast_joins(spark):
        assert_matches_sql(
            JOBS[name](spark, rough_data), _get_reference_sql(name), rough_data
        )


@pytest.mark.parametrize(
    ("job", "sql", "json_columns"),
    [
        (
            semi_structured.load_posts_json,
            semi_structured_sql.POST_FIELDS,
            {"hashtags"},
        ),
        (
            semi_structured.trace_events_by_executable,
            semi_structured_sql.TRACING_EVENTS,
            {"record", "record_attributes"},
        ),
        (
            semi_structured.bank_raw_records,
            semi_structured_sql.BANK_RECORD_OBJECTS,
            {"record"},
        ),
    ],
    ids=["posts", "traces", "records"],
)
def test_json_results_match_sql_ignoring_formatting(
    spark, data_dir, job, sql, json_columns
):
    result_df = job(spark, data_dir)

    def normalize_json(row):
        return [
            (
                json.dumps(json.loads(value), sort_keys=True)
                if value and name in json_columns
                else value
            )
            for name, value in zip(result_df.columns, row)
        ]

    assert_rows(
        map(normalize_json, result_df.collect()),
        map(normalize_json, connect_duckdb(data_dir).sql(sql).fetchall()),
    )


def test_events_are_sorted_by_timestamp_desc_nulls_last(spark, data):
    timestamps = [
        row.observed_timestamp
        for row in semi_structured.log_messages_by_logger(spark, data).collect()
    ]
    sorted_non_null = sorted(filter(None, timestamps), reverse=True)
    assert timestamps == sorted_non_null + [None] * (
        len(timestamps) - len(sorted_non_null)
    )
