"""Round-trip tests for every source and sink."""

from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from gaugeworks.jobs import airports, people
from gaugeworks.operators import counter_blocks
from gaugeworks.sources import catalog, csv_exports, delimited, files, vector_text
from gaugeworks.sources.versions import VersionedFolder
from tests.comparison import assert_rows_equal, read_output_lines


@pytest.fixture
def file_with(tmp_path):
    def write_file(content: str, name: str = "input") -> str:
        (tmp_path / name).write_bytes(content.encode())
        return str(tmp_path / name)

    return write_file


def test_text_round_trip_handles_mixed_line_endings(spark, file_with, tmp_path):
    lines_df = files.read_text(
        spark, [file_with("a\rb\r\n\nc"), file_with("é", "second")]
    )
    files.write_text(
        lines_df,
        str(tmp_path / "out"),
        F.format_string("<%s>", "line"),
        single_file=True,
    )
    assert read_output_lines(tmp_path / "out") == ["<>", "<a>", "<b>", "<c>", "<é>"]
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    with pytest.raises(AnalysisException, match="already exists"):
        files.write_text(lines_df, str(tmp_path / "out"), F.col("line"))


def test_reads_csv_json_and_xml(spark, file_with):
    csv_path = file_with('name,n\n"a, ""b""",1\n,2\n', "csv")
    assert_rows_equal(files.read_csv(spark, csv_path), [('a, "b"', 1), (None, 2)])
    assert_rows_equal(
        files.read_csv(spark, csv_path, infer=False).select("n"), [("1",), ("2",)]
    )
    assert_rows_equal(
        files.read_json(spark, file_with('{"a": {"b": [1]}}\n{}', "json")).select(
            "a.b"
        ),
        [([1],), (None,)],
    )
    xml_path = file_with(
        '<all><row id="1"><v p="x">5</v></row><row id="2"/></all>', "xml"
    )
    assert_rows_equal(
        files.read_xml(
            spark, xml_path, "row", "_id int, v array<struct<_p: string, _VALUE: int>>"
        ),
        [(1, [("x", 5)]), (2, None)],
    )


def test_csv_export_infers_column_types_from_all_values(spark, file_with):
    path = file_with(
        f'id,"a.b","two\nlines",big,odd,odd,\n1,1,"x\ny",{2**63}, 1,1e3,\n-2,2.5,"",1,2,3,\n'
    )
    export = csv_exports.load_export(spark, path)
    assert export.table.dtypes[:4] == [
        ("id", "bigint"),
        ("a.b", "double"),
        ("two\nlines", "string"),
        ("big", "double"),
    ]
    assert_rows_equal(
        export.table,
        [
            (1, 1.0, "x\ny", 2.0**63, " 1", "1e3", None),
            (-2, 2.5, None, 1.0, "2", "3", None),
        ],
    )
    column_stats = export.columns.sort("position").collect()
    assert [tuple(column_stats[n]) for n in (0, 5, 6)] == [
        (0, "id", "whole", 2, 0, -2.0, 1.0, -0.5),
        (5, "odd", "text", 2, 0, None, None, None),
        (6, "", "text", 0, 2, None, None, None),
    ]
    assert {
        dtype
        for _, dtype in csv_exports.load_export(spark, path, as_text=True).table.dtypes
    } == {"string"}


def test_reads_xml_blocks_with_explicit_or_inferred_schema(spark, file_with, reports):
    results_xml = (
        '<measValue measObjLdn="o"><r p="2">1.50</r><r p="1">surplus</r></measValue>'
    )
    path = file_with(
        f'<all><measInfo><granPeriod endTime="t"/><measType p="1">a</measType>{results_xml}</measInfo></all>'
    )
    blocks_df = files.read_xml(
        spark, path, counter_blocks.BLOCK_TAG, counter_blocks.BLOCK_SCHEMA
    )
    assert_rows_equal(
        counter_blocks.block_readings(blocks_df), [(None, "t", "o", "a", "1.50")]
    )
    inferred_df = files.read_xml(spark, path, "measInfo", repeated=["measType"])
    assert_rows_equal(
        inferred_df.select("measType._VALUE", "measValue.r._VALUE"),
        [(["a"], ["1.50", "surplus"])],
    )
    assert reports["xml_schema"] == [
        {"row_tag": "measInfo", "schema": inferred_df.schema.simpleString()}
    ]


def test_merges_schemas_across_partitions(spark, frame, tmp_path):
    files.write_parquet(frame("id int, a int", (1, 2)), f"{tmp_path}/key=1")
    files.write_parquet(frame("id int, b string", (3, "x")), f"{tmp_path}/key=2")
    assert_rows_equal(
        files.read_merged_partitions(spark, str(tmp_path)).select(
            "id", "a", "b", "key"
        ),
        [(1, 2, None, 1), (3, None, "x", 2)],
    )


def test_malformed_delimited_lines_raise_only_in_strict_mode(frame):
    schema = "name string, n int"
    lines_df = frame("line string", "name,n", '"a,b",1', ",", "c,x", "d")
    assert_rows_equal(
        delimited.parse_delimited(lines_df, schema, header="name,n", strict=False),
        [("a,b", 1), (None, None), ("c", None), (None, None)],
    )
    with pytest.raises(PySparkException, match="not a record of 2"):
        delimited.parse_delimited(lines_df, schema, header="name,n").collect()


def test_reads_and_validates_edge_lists_and_ratings(spark, file_with):
    assert_rows_equal(
        delimited.read_edge_list(
            spark, file_with("# note\n\n 9000000000\t2 \n1 2 0.5 more"), canonical=True
        ),
        [(2, 9 * 10**9), (1, 2)],
    )
    for malformed_line in ("1", "1 x 2"):
        with pytest.raises(PySparkException, match="not a record of 2"):
            delimited.read_edge_list(spark, file_with(malformed_line, "broken")).count()
    ratings_df = delimited.read_ratings(spark, file_with("1::2::3.5::60", "ratings"))
    assert_rows_equal(
        ratings_df.withColumn("rated_at", F.unix_seconds("rated_at")), [(1, 2, 3.5, 60)]
    )
    with pytest.raises(PySparkException, match="not a record of 4"):
        delimited.read_ratings(spark, file_with("1::2::3.5", "short")).count()


def test_libsvm_vectors_match_spark_reader(spark, file_with, tmp_path):
    path = file_with("1 1:0.5 4:2\n0\n")
    stored_df = vector_text.write_sparse_vectors(
        vector_text.read_libsvm(spark, path).drop("valid"), 4, str(tmp_path / "vectors")
    )
    assert_rows_equal(
        stored_df,
        [(1.0, SparseVector(4, [0, 3], [0.5, 2.0])), (0.0, SparseVector(4, [], []))],
    )
    assert_rows_equal(stored_df, spark.read.format("libsvm").load(path))


@pytest.mark.parametrize(
    ("layout", "line"),
    [
        ("spaces", " -1 2.5  1E-300 "),
        ("comma", "-1,2.5 1E-300"),
        ("brackets", "(-1,[2.5, 1E-300])"),
    ],
)
def test_parses_dense_vectors(frame, layout, line):
    assert_rows_equal(
        vector_text.parse_labeled_vectors(frame("line string", line, "x"), layout),
        [(-1.0, [2.5, 1e-300]), (None, None)],
    )


def test_catalog_table_is_created_once_and_appended_to(
    spark, file_with, tmp_path, reports
):
    for _ in range(2):
        catalog.catalog_table(
            spark, "pairs", "key int, value string", str(tmp_path / "table")
        )
        catalog.load_into_table(
            spark, "pairs", file_with("1\x01a\n2\x01\n"), "csv", sep="\x01"
        )
    assert_rows_equal(
        catalog.sql_query(spark, "SELECT * FROM pairs"), [(1, "a"), (2, None)] * 2
    )
    assert [metrics["n_rows"] for metrics in reports["catalog_table"]] == [2, 4]


def test_people_with_inferred_schema_are_queryable_by_path_and_global_view(
    spark, tables, tmp_path
):
    output_path = str(tmp_path / "people")
    query = f"SELECT count(profile.k) FROM parquet.`{output_path}`"
    expected = people.json_field_extract(spark, tables).agg(F.count("k"))
    assert_rows_equal(
        people.people_json_to_parquet(
            spark, tables, output_path, query, infer_schema=True
        ),
        expected,
    )
    assert_rows_equal(
        spark.newSession().sql(
            "SELECT count(profile.k) FROM global_temp.stored_people"
        ),
        expected,
    )


def test_failed_write_preserves_latest_version(spark, tmp_path):
    def failing_write(path: str) -> None:
        Path(path).mkdir(parents=True)
        raise OSError("disk full")

    versions = VersionedFolder(spark, str(tmp_path))
    first_version = versions.publish(lambda path: None)
    with pytest.raises(OSError):
        versions.publish(failing_write)
    assert versions.latest().endswith(first_version)
    assert versions.publish(lambda path: None) in versions.find(2)


def test_finds_latest_version_without_listing_all_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(VersionedFolder, "versions")
    for version in range(70):
        (tmp_path / f"{version:010d}/attempt").mkdir(parents=True)
        (tmp_path / f"{version:010d}/attempt/_COMMITTED").touch()
        assert VersionedFolder(spark, str(tmp_path)).last_number() == version


def test_people_follow_joins_writes_each_join_type_as_text(
    spark, make_tables, tmp_path
):
    edges = [{"follower_id": 5, "followed_id": 1}, {"follower_id": 6, "followed_id": 3}]
    people.people_follow_joins(
        spark,
        make_tables(
            people=[{"person_id": 1, "age": 30}, {"person_id": 2}], followers=edges
        ),
        f"{tmp_path}/joins",
    )
    both, left, right = "1,30,1,5", "2,,,", ",,3,6"
    expected = {
        "inner": [both],
        "left": [both, left],
        "right": [right, both],
        "full": [right, both, left],
    }
    assert {
        join_type: read_output_lines(tmp_path / "joins" / join_type)
        for join_type in expected
    } == expected


def test_airport_jobs_write_expected_files(spark, tables, tmp_path, reports):
    usa_rows = airports.airports_in_usa(spark, tables, str(tmp_path / "usa")).collect()
    assert read_output_lines(tmp_path / "usa") == sorted(
        f"{row.name}, {row.city}" for row in usa_rows
    )
    assert reports["airport_lines"][0]["n_malformed"] >= 4

    for min_latitude in (40, 60):
        northern_rows = airports.airports_by_latitude(
            spark, tables, str(tmp_path / "north"), min_latitude, single_file=True
        ).collect()
    latest_path = VersionedFolder(spark, str(tmp_path / "north")).latest()
    assert read_output_lines(latest_path) == sorted(
        f"{row.name}, {row.latitude}" for row in northern_rows
    )

    pairs = airports.airports_country_pairs(
        spark, tables, str(tmp_path / "pairs")
    ).collect()
    assert read_output_lines(tmp_path / "pairs/upper_case") == sorted(
        f"({row.name},{row.country_upper})" for row in pairs
    )
    assert len(read_output_lines(tmp_path / "pairs/outside_usa")) == sum(
        row.outside_usa for row in pairs
    )
