"""Test that the fast paths for XML validation and reading match full parsing."""

from pyspark.sql import functions as F
from gaugeworks.operators.counter_blocks import (
    BLOCK_SCHEMA,
    BLOCK_TAG,
    block_readings,
    list_blocks,
    store_blocks,
)
from gaugeworks.sources.files import read_xml
from tests.comparison import assert_rows_equal

# All samples are synthetic; those in INVALID_XML are intentionally malformed.
TYPICAL_XML = [
    '<?xml version="1.0" encoding="ISO-8859-1"?>\n<?xml-stylesheet href="v.xsl"?>\n<a xmlns="u">é &amp; ü</a>\n',
    "<!-- c --><a>1<!-- <b> -->2<?p <!-- ?><![CDATA[<!-- stays -->]]></a><!-- c -->",
    ' <x:a xmlns:x="u"/>',
]
EDGE_CASE_XML = [
    '<?xml version="1.1"?><a>&#1;</a>',
    "<!DOCTYPE a [<!ELEMENT a ANY>]><a><!-- c --></a>",
]
INVALID_XML = [
    None,
    "",
    "<a><b></a>",
    "<a/><a/>",
    "<a/>rest",
    "<a>&unknown;</a>",
    "<a><!-- a -- b --></a>",
    '<a b="<!-- c -->"/>',
    "<a>]]<!-- c -->></a>",
    "<\0a\0/\0>\0",
]


def test_only_files_with_blank_or_nested_values_are_read_as_structs(spark, tmp_path):
    values_by_case = {
        "plain": "1 &lt; 2",
        "empty": "",
        "nested 100%": "1<unit/>",
        "blank": " ",
        "escaped": "&lt;/b&gt;",
    }
    for name, value in values_by_case.items():
        measurements_xml = f'<measValue/><measValue measObjLdn="{name}"><r p="1">{value}</r><r>2</r><r>3</r></measValue>'
        (tmp_path / f"{name}.xml").write_text(
            f"<a><measInfo><measType>c</measType><measType/>{measurements_xml}</measInfo></a>"
        )
    blocks_df = store_blocks(
        lambda schema: read_xml(spark, str(tmp_path), BLOCK_TAG, schema).withColumn(
            "schema", F.lit(schema)
        )
    )
    reparsed_df = blocks_df.filter(F.col("schema") == BLOCK_SCHEMA).select(
        F.col("measValue._measObjLdn")[1]
    )
    assert_rows_equal(reparsed_df, [("nested 100%",), ("blank",), ("escaped",)])
    struct_blocks_df = read_xml(spark, str(tmp_path), BLOCK_TAG, BLOCK_SCHEMA)
    for operator in (list_blocks, block_readings):
        assert_rows_equal(
            operator(blocks_df.drop("schema")), operator(struct_blocks_df)
        )
    expected = [([f"c={text}", "=2"],) for text in ("1 < 2", "", "1", "", "</b>")]
    assert_rows_equal(list_blocks(blocks_df).select("readings"), expected)
