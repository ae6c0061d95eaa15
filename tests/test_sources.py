import hashlib

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error, to_json

from emberline.functions.variant import extract_text
from emberline.plans import staging
from emberline.session import clone_session
from emberline.sources import tables
from emberline.sources.changes import DeleteResult, delete_rows, update_table
from emberline.sources.delimited import (
    CsvLayout,
    load_csv,
    load_csv_inferred,
    parse_csv,
)
from emberline.sources.files import checksum_files, read_files, write_files
from emberline.sources.fixed_width import ColumnSpec, parse_fixed_width
from emberline.sources.json_files import load_json, parse_json_files, parse_json_lines
from emberline.sources.lines import read_lines, split_lines
from emberline.sources.rejects import (
    LoadReport,
    filter_accepted_rows,
    get_rejects_table_name,
)
from tests.support import assert_rows, get_physical_plan, read_url, write_text_files

LAYOUT = CsvLayout({"n": "int", "name": "string", "size": "double"}, null_token="?")
EDGE_CASE_PATHS = [
    "top",
    "a/_b.txt",
    "a/.c",
    "a b/é+%41.txt",
    "k=v/x:y",
    "d/e/f/g/h/[1]*?.txt",
    "a/z.gz",
    "a/b._COPYING_",
]

# These files, including their malformed lines, are synthetic test data.
MALFORMED_LINES = [
    "1,too few",
    "1,too,2,many",
    "x,word,1",
    "1.5,fraction,1",
    '1,"open quote,2',
]
CSV_FILES = {
    "a.csv.gz": 'n,name,size\r\n1,"Doe, ""J""",2.5\r\n\r\n?, 007 ,\r\n'
    + "\n".join(MALFORMED_LINES),
    "deep/b.csv": '9,this first line is skipped,9\n2,"",?\n2,"",?\n3,back\\slash,1e3\n',
    "header only.csv": "n,name,size\n",
    "empty.csv": "",
}
VALID_ROWS = [
    (1, 'Doe, "J"', 2.5),
    (None, " 007 ", None),
    (2, None, None),
    (2, None, None),
    (3, "back\\slash", 1000.0),
]


def _make_files_df(spark, contents):
    return spark.createDataFrame(
        list(contents.items()), "relative_path string, content string"
    )


def test_load_csv_loads_valid_lines_and_rejects_malformed_lines(spark, tmp_path, table):
    folder = write_text_files(tmp_path, CSV_FILES)
    for _ in range(2):
        assert load_csv(spark, folder, LAYOUT, table) == LoadReport(
            table, len(VALID_ROWS), len(MALFORMED_LINES)
        )
        assert_rows(spark.table(table), VALID_ROWS)
        assert_rows(
            spark.table(get_rejects_table_name(table)),
            [("a.csv.gz", line) for line in MALFORMED_LINES],
        )


def test_csv_from_dataframe_is_parsed_once_with_same_result(spark):
    lines_df = split_lines(_make_files_df(spark, CSV_FILES), skip_header=True)
    accepted_df = filter_accepted_rows(parse_csv(lines_df, LAYOUT)).drop(
        "relative_path"
    )
    assert get_physical_plan(accepted_df).count("from_csv") == 1
    assert_rows(accepted_df, VALID_ROWS)


@given(
    st.lists(
        st.lists(st.sampled_from(["", " ", "\t", "\r", "1,a,2", "1,a,2\r", "x"])),
        min_size=15,
        max_size=25,
    )
)
@settings(deadline=None, max_examples=4)
def test_every_data_line_is_loaded_or_rejected_by_both_readers(
    spark, tmp_path_factory, files
):
    contents = {
        f"{index}.csv": "\n".join(lines)
        for index, lines in enumerate([*files, ["", "1,a,2", "  "]])
    }
    data_lines = [
        (name, line.removesuffix("\r"))
        for name, text in contents.items()
        for line in text.split("\n")[1:]
    ]
    expected = [
        (name, None if line == "1,a,2" else line) for name, line in data_lines if line
    ]
    folder = write_text_files(tmp_path_factory.mktemp("lines"), contents)
    for lines_df in (
        read_lines(spark, folder, skip_header=True),
        split_lines(_make_files_df(spark, contents), skip_header=True),
    ):
        assert_rows(
            parse_csv(lines_df, LAYOUT).select("relative_path", "rejected"), expected
        )


def test_header_is_skipped_only_in_first_file_split(spark, tmp_path):
    folder = write_text_files(tmp_path, {"long.csv": "\n".join(map(str, range(3000)))})
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    lines_df = read_lines(clone_session(spark, split_conf), folder, skip_header=True)
    assert sorted(int(row.line) for row in lines_df.collect()) == list(range(1, 3000))


def test_loading_empty_folder_creates_empty_table(spark, tmp_path, table):
    assert load_csv(spark, str(tmp_path), LAYOUT, table) == LoadReport(table, 0, 0)
    assert spark.table(table).isEmpty()


def test_schema_inference_scans_all_values_under_most_common_header(
    spark, tmp_path, table
):
    header = '"a b";c.d;Text;none;text\n'
    files = {
        "1": header + '1;2;3;;x\r\n1;2\n\n"4";;5;"";y',
        "2": header + "6;99999999999999999999;word;;z\n",
        "3": "p;q;r;s;t\nx;x;x;x;x\n",
        "4": "\n" + header,
    }
    loaded_df = load_csv_inferred(spark, write_text_files(tmp_path, files), table, ";")
    assert loaded_df.dtypes == [
        ("a_b", "bigint"),
        ("c.d", "double"),
        ("Text", "string"),
        ("none", "string"),
        ("text_5", "string"),
    ]
    assert_rows(
        loaded_df,
        [
            (1, 2.0, "3", None, "x"),
            (4, None, "5", None, "y"),
            (6, 1e20, "word", None, "z"),
        ],
    )


def test_fixed_width_counts_code_points(spark):
    lines_df = split_lines(
        _make_files_df(
            spark, {"f": "é😀  1.5ignored\r\n   \nab   2\nx\n    ERR\ny   NaN"}
        )
    )
    parsed_df = parse_fixed_width(
        lines_df, [ColumnSpec("code", 0, 3), ColumnSpec("value", 4, 7, "double")]
    ).drop("relative_path")
    assert_rows(
        parsed_df, [("é😀", 1.5), ("ab", 2.0), ("x", None), (None, None), ("y", None)]
    )


def test_load_json_produces_one_record_per_element(spark, tmp_path, table):
    # The invalid files are synthetic test data.
    files = {
        "list": '[{"a": 1},\n null, [2]]',
        "lone": '{"a": 1, "a": 2}',
        "none": "[]",
        "cut": '[{"a": 1}, {"a',
    }
    invalid = dict(
        enumerate(
            [
                "",
                " ",
                "[1] x",
                "1, 2",
                "1],[2",
                "[1],[2]",
                "[1]]",
                "{'a': 1}",
                "[NaN]",
                "[1,]",
            ]
        )
    )
    invalid = {"cut": files["cut"]} | {
        f"bad{index}": text for index, text in invalid.items()
    }
    assert load_json(
        spark, write_text_files(tmp_path, files | invalid), table
    ) == LoadReport(table, 4, len(invalid))
    records_df = spark.table(table).withColumn("record", to_json("record"))
    assert_rows(
        records_df,
        [
            ("list", 0, '{"a":1}'),
            ("list", 1, "null"),
            ("list", 2, "[2]"),
            ("lone", 0, '{"a":2}'),
        ],
    )
    assert_rows(spark.table(get_rejects_table_name(table)), invalid.items())


def test_json_array_exceeding_variant_size_limit_is_fully_parsed(spark):
    element_sql = """'{"id": 1, "text": "' || repeat('x', 100000 + id) || '"},'"""
    files_df = spark.range(1).selectExpr(
        "'big' AS relative_path",
        f"'[' || repeat({element_sql}, 1400) || '0]' AS content",
    )
    assert (
        parse_json_files(files_df).where(extract_text("record", "$.id") == "1").count()
        == 1400
    )


def test_duplicate_json_keys_are_parsed_regardless_of_session_config(spark):
    for parse in (
        parse_json_files,
        lambda files_df: parse_json_lines(split_lines(files_df)),
    ):
        strict_session = clone_session(
            spark, {"spark.sql.variant.allowDuplicateKeys": "false"}
        )
        assert_rows(
            parse(_make_files_df(strict_session, {"f": '{"a": 1, "a": 2}'})).select(
                to_json("record")
            ),
            [('{"a":2}',)],
        )


def test_json_lines_must_be_objects(spark):
    events_df = parse_json_lines(
        split_lines(_make_files_df(spark, {"f": '{"a": 1}\r\n[1]\n{"a"\n7\n{}'}))
    )
    assert_rows(events_df.select(to_json("record")), [('{"a":1}',), ("{}",)])


def test_folder_tree_round_trips_with_empty_and_hidden_files(spark, tmp_path):
    contents = {name: name for name in EDGE_CASE_PATHS} | {"a/empty": ""}
    folder = str(tmp_path / "root folder")
    write_files(_make_files_df(spark, contents), folder)
    assert {
        row.relative_path: row.content.decode()
        for row in read_files(spark, folder).collect()
    } == contents
    for path, size, url, md5 in checksum_files(spark, folder).collect():
        content = contents[path].encode()
        assert (size, md5, read_url(url)) == (
            len(content),
            hashlib.md5(content).hexdigest(),
            content,
        )


@pytest.mark.parametrize("compress", [False, True])
def test_all_staged_files_are_read_with_original_paths(spark, compress):
    folder = staging.deliver(
        _make_files_df(spark, {name: name for name in EDGE_CASE_PATHS}),
        compress=compress,
    )
    assert_rows(
        staging.with_staged_path(read_lines(spark, folder)),
        zip(EDGE_CASE_PATHS, EDGE_CASE_PATHS),
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="not a plain path"):
        write_files(
            _make_files_df(spark, {"../outside": "x"}), str(tmp_path / "inside")
        )
    assert not (tmp_path / "outside").exists()


@pytest.fixture
def stored(spark, table):
    tables.replace_table(
        spark.createDataFrame([(1, 10), (2, None), (None, 30)], "k int, v int"), table
    )
    return table


def test_replacing_table_from_itself_does_not_break_existing_readers(spark, stored):
    original_df = spark.table(stored)
    assert_rows(
        tables.replace_table_from_query(
            spark, f"SELECT sum(v) AS total FROM {stored}", stored
        ),
        [(40,)],
    )
    assert original_df.count() == 3


def test_append_matches_columns_by_name(spark, table):
    tables.replace_table_from_pandas(spark, pd.DataFrame({"a": [1], "b": ["x"]}), table)
    new_rows_df = spark.createDataFrame([("y", 2)], "b string, a bigint")
    tables.append_table(new_rows_df, table)
    assert_rows(spark.table(table), [(1, "x"), (2, "y")])


def test_fan_out_writes_same_rows_to_all_tables(spark, database):
    batch_df = spark.range(40).select(
        expr("reflect('java.util.UUID', 'randomUUID')").alias("k"), "id"
    )
    targets = {f"{database}.a": ["k"], f"{database}.b": ["k", "id"]}
    assert_rows(
        tables.fan_out(batch_df, targets, ["id"]),
        [(name, row_id, 1) for name in targets for row_id in range(40)],
    )
    assert_rows(spark.table(f"{database}.a"), spark.table(f"{database}.b").select("k"))


def test_managed_tables_are_not_dropped(spark, table):
    spark.range(2).write.saveAsTable(table)
    with pytest.raises(ValueError, match="not an external table"):
        tables.drop_table(spark, table)


def test_update_and_delete_skip_rows_where_condition_is_null(spark, stored):
    assert (
        update_table(spark, stored, {"k": col("v"), "v": col("k")}, col("v") < 20) == 1
    )
    assert delete_rows(spark, stored, col("v") > 20) == DeleteResult(3, 2)
    assert_rows(spark.table(stored), [(10, 1), (2, None)])
    assert update_table(spark, stored, {"v": lit(0)}) == 2
    assert delete_rows(spark, stored).rows_deleted == 2
    assert update_table(spark, stored, {"v": lit(0)}) == 0


def test_update_with_no_matching_rows_skips_write(spark, stored, stored_plans):
    assert (
        update_table(spark, stored, {"v": lit(0)}, col("k") > 9) == 0
        and not stored_plans
    )


def test_update_and_delete_using_source_table(spark, stored):
    source_df = spark.createDataFrame(
        [(2, 5), (None, 6), (None, 6), (9, 7), (9, 8)], "k int, new int"
    )
    assert (
        update_table(spark, stored, {"v": col("new")}, source=source_df, on=["k"]) == 1
    )
    with pytest.raises(ValueError, match="more than once"):
        update_table(
            spark,
            stored,
            {"v": col("new")},
            source=source_df.union(source_df),
            on=["k"],
        )
    assert (
        delete_rows(
            spark, stored, col("v") == col("new"), source=source_df, on=["k"]
        ).rows_deleted
        == 1
    )
    assert_rows(spark.table(stored), [(1, 10), (None, 30)])


def test_failed_update_leaves_table_unchanged(spark, stored):
    with pytest.raises(Exception, match="interrupted"):
        update_table(spark, stored, {"v": raise_error("interrupted")}, col("k") == 2)
    assert_rows(spark.table(stored), [(1, 10), (2, None), (None, 30)])
