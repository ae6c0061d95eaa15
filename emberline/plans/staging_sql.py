"""DuckDB SQL builders that parse staged feeds into lines and well-formed records."""

from emberline.plans import staging
from emberline.sources.delimited import CsvLayout

_DUCKDB_TYPES = {"string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def build_lines_sql(feed: str) -> str:
    """Build a query returning ``relative_path``, 1-based ``line_no`` and ``line`` for a feed's non-empty lines."""
    return rf"""
    SELECT * FROM (
        SELECT relative_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (SELECT relative_path, regexp_split_to_array(file_text, '\r?\n') AS lines
              FROM stage_files WHERE starts_with(relative_path, '{feed}/'))
    ) WHERE line <> ''
    """


def build_split_fields_sql(line_expr: str, separator: str, null_token: str = "") -> str:
    """Build an expression that splits a CSV line into a list of unquoted fields."""
    raw_fields_expr = f"""regexp_extract_all({line_expr} || '{separator}', '("(?:[^"]|"")*"|[^{separator}]*){separator}', 1)"""
    unquote_expr = """if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)"""
    return f"list_transform({raw_fields_expr}, lambda f: nullif(nullif({unquote_expr}, ''), '{null_token}'))"


def build_records_sql(feed: str, layout: CsvLayout) -> str:
    """Build a query returning the layout's columns, ``relative_path``, ``line`` and ``well_formed`` per data line."""
    cast_exprs = {
        name: f"TRY_CAST(fields[{position}] AS {_DUCKDB_TYPES.get(data_type, data_type)})"
        for position, (name, data_type) in enumerate(layout.fields.items(), start=1)
    }
    cast_checks = [
        f"(fields[{position}] IS NULL OR {expr} IS NOT NULL)"
        for position, expr in enumerate(cast_exprs.values(), start=1)
    ]
    return f"""
    SELECT {", ".join(f'{expr} AS "{name}"' for name, expr in cast_exprs.items())}, relative_path, line,
           len(fields) = {len(cast_exprs)} AND {" AND ".join(cast_checks)} AS well_formed
    FROM (SELECT *, {build_split_fields_sql("line", layout.separator, layout.null_token)} AS fields FROM ({build_lines_sql(feed)}))
    WHERE line_no > {int(layout.header)}
    """


def _build_valid_records_sql(feed: str, layout: CsvLayout) -> str:
    return f"SELECT * EXCLUDE (relative_path, line, well_formed) FROM ({build_records_sql(feed, layout)}) WHERE well_formed"


PASSENGER_RECORDS = _build_valid_records_sql("passengers", staging.PASSENGERS)
SPEND_RECORDS = _build_valid_records_sql("spend", staging.SPEND)
CHURN_RECORDS = _build_valid_records_sql("churn", staging.CHURN)
GEM_RECORDS = _build_valid_records_sql("gems", staging.GEMS)
WINE_RECORDS = _build_valid_records_sql("wine", staging.WINE)
