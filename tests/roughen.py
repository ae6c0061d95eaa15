"""Write a dirty copy of the test tables, injecting nulls, NaN, infinities, duplicate rows and hot keys."""

from __future__ import annotations

from tests.support import connect_duckdb

# Per table: (columns left unchanged, columns skewed by setting a third of the rows to the most frequent value).
_CORRUPTION_SPECS = {
    "ticks": (["tick_id"], ["ticker", "last_date"]),
    "daily_prices": (["symbol", "price_date", "basket"], []),
    "campaign_spend": (
        [],
        [
            "campaign",
            "channel",
            "spend_date",
            "total_clicks",
            "total_cost",
            "ads_served",
        ],
    ),
    "weather_readings": ([], ["date_valid_std"]),
    "card_profiles": (["profile_id", "kind"], ["x", "y"]),
    "card_transactions": (
        ["transaction_id"],
        ["customer_id", "terminal_id", "tx_time_seconds"],
    ),
    "shop_members": (["email"], ["avg_session_length_min", "avg_time_on_app_min"]),
    "shop_values": ([], ["email"]),
    "model_predictions": ([], ["prediction_timestamp"]),
    "bank_contacts": (["contact_id"], ["age", "balance"]),
    "lineage_edges": (["edge_id"], ["target_object"]),
    "stage_files": (["relative_path", "last_modified", "file_text"], []),
    "documents": (["doc_id"], ["source"]),
    "embeddings": (["vec_id"], ["embedding"]),
    "labels": (["doc_id"], []),
    "benchmark": (["item_id", "text"], []),
    "conversations": (["conv_id"], []),
}
_TABLES_WITH_DUPLICATES = (
    "ticks",
    "daily_prices",
    "campaign_spend",
    "weather_readings",
    "shop_values",
    "model_predictions",
)


def write_dirty_copy(source_dir: str, target_dir: str) -> None:
    with connect_duckdb(source_dir) as connection:
        for table, (preserved_cols, skewed_cols) in _CORRUPTION_SPECS.items():
            relation, select_exprs = connection.table(table), []
            for name, data_type in zip(relation.columns, relation.types):
                value_expr = (
                    f"if(hash(t) % 3 = 0, (SELECT mode({name}) FROM {table}), {name})"
                    if name in skewed_cols
                    else name
                )
                when_clauses = "WHEN 0 THEN NULL"
                if data_type == "DOUBLE":
                    when_clauses += " WHEN 1 THEN 'NaN' WHEN 2 THEN 'Infinity' WHEN 3 THEN '-Infinity'"
                hash_modulus = 400 if table == "daily_prices" else 30
                corrupted_expr = f"CASE hash(t, '{name}') % {hash_modulus} {when_clauses} ELSE {value_expr} END AS {name}"
                select_exprs.append(name if name in preserved_cols else corrupted_expr)
            query = f"SELECT {', '.join(select_exprs)} FROM {table} AS t"
            if table in _TABLES_WITH_DUPLICATES:
                query = f"WITH once AS MATERIALIZED ({query}) FROM once UNION ALL FROM once WHERE hash(once) % 5 = 0"
            connection.sql(query).write_parquet(f"{target_dir}/{table}.parquet")
