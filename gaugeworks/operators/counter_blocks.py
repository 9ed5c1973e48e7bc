"""Raw blocks from measurement files, for inspecting what a network element actually sent.

The input has one row per ``measInfo`` element, as returned by ``read_xml`` with ``BLOCK_SCHEMA`` or by
:func:`store_blocks`. Unlike in ``counters``, values remain strings and are matched to counters by
position, ignoring their ``p`` attributes. Other input columns are passed through.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.functions.arrays import zip_explode, zip_shortest
from gaugeworks.plans.workspace import store

BLOCK_TAG = "measInfo"
BLOCK_SCHEMA = """
    granPeriod struct<_duration: string, _endTime: string>,
    measType array<struct<_p: string, _VALUE: string>>,
    measValue array<struct<_measObjLdn: string, r: array<struct<_p: string, _VALUE: string>>>>"""

_STRING_BLOCK_SCHEMA = BLOCK_SCHEMA.replace(
    "struct<_p: string, _VALUE: string>", "string"
)
_CHILD_TAGS = ("granPeriod", "measType", "measValue")
# Stored blocks are too compact for Spark to split their files, so write small files to balance work across cores.
_BLOCKS_PER_FILE = 10_000
# Matched against NUL-delimited strings. NUL is a safe delimiter because it cannot occur in XML.
_MARKUP_OR_BLANK_PATTERN = r"</|\x00[\x01-\x20]++\x00"


def _structs_to_strings(blocks: DataFrame) -> DataFrame:
    """Replace each counter and result struct with its string value."""
    if not isinstance(blocks.schema["measType"].dataType.elementType, StructType):
        return blocks
    meas_values = F.transform(
        "measValue",
        lambda meas_value: meas_value.withField("r", meas_value["r"]["_VALUE"]),
    )
    return blocks.withColumns(
        {"measType": F.col("measType._VALUE"), "measValue": meas_values}
    )


def store_blocks(read: Callable[[str], DataFrame]) -> DataFrame:
    """Parse XML files and materialize their blocks. ``read(schema)`` must use ``BLOCK_TAG`` as the row tag.

    Spark parses counters and results twice as fast as strings than as structs. The two can differ
    when an element is blank or has children, so only files that may contain such an element are
    reparsed with ``BLOCK_SCHEMA``.
    """
    path = F.col("_metadata.file_path")
    joined_text = F.concat_ws(
        "\0",
        F.lit(""),
        "measType",
        F.flatten(F.array_compact("measValue.r")),
        F.lit(""),
    )
    helper_columns = {
        "_path": path,
        "_in_doubt": joined_text.rlike(_MARKUP_OR_BLANK_PATTERN),
    }
    blocks = store(
        read(_STRING_BLOCK_SCHEMA).withColumns(helper_columns),
        "blocks",
        maxRecordsPerFile=_BLOCKS_PER_FILE,
    )
    reparse_paths = [
        file_path
        for (file_path,) in blocks.filter("_in_doubt")
        .select("_path")
        .distinct()
        .collect()
    ]
    if not reparse_paths:
        return blocks.drop(*helper_columns)
    reparsed = store(
        _structs_to_strings(read(BLOCK_SCHEMA).filter(path.isin(reparse_paths))),
        "blocks",
        maxRecordsPerFile=_BLOCKS_PER_FILE,
    )
    return (
        blocks.filter(~F.col("_path").isin(reparse_paths))
        .drop(*helper_columns)
        .unionByName(reparsed)
    )


def _fill_null_texts(column: str) -> Column:
    """Replace a null array with an empty array, and null elements with empty strings."""
    return F.coalesce(
        F.transform(column, lambda text: F.coalesce(text, F.lit(""))), F.array()
    )


def _period_columns() -> list[Column]:
    aliases = {"_duration": "duration", "_endTime": "end_time"}
    return [
        F.nullif(F.col("granPeriod")[field], F.lit("")).alias(name)
        for field, name in aliases.items()
    ]


def list_blocks(blocks: DataFrame) -> DataFrame:
    """Return each block's period, ``counters``, ``objects`` and ``readings`` (formatted as ``counter=value``)."""

    def format_readings(results: Column) -> Column:
        pairs = zip_shortest(
            "counters",
            results,
            lambda counter, value: F.concat_ws("", counter, F.lit("="), value),
        )
        return F.coalesce(pairs, F.array())

    return (
        _structs_to_strings(blocks)
        .withColumn("counters", _fill_null_texts("measType"))
        .select(
            *blocks.drop(*_CHILD_TAGS).columns,
            *_period_columns(),
            "counters",
            _fill_null_texts("measValue._measObjLdn").alias("objects"),
            F.coalesce(
                F.flatten(F.transform("measValue.r", format_readings)), F.array()
            ).alias("readings"),
        )
    )


def block_readings(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per reading, with its period, ``object_name``, ``counter`` and ``value``."""
    # Fill nulls last to avoid lambda functions, so whole-stage codegen can fuse these steps into one loop.
    readings = (
        _structs_to_strings(blocks)
        .withColumn("object", F.explode("measValue"))
        .select(
            *blocks.drop(*_CHILD_TAGS).columns,
            *_period_columns(),
            F.col("object._measObjLdn").alias("object_name"),
            zip_explode("measType", "object.r").alias("counter", "value"),
        )
    )
    return readings.fillna("", ["object_name", "counter", "value"])
