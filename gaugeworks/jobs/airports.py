"""Jobs that extract airport data from a headerless CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import parse_plain_decimal
from gaugeworks.jobs.support import csv_fields_sql
from gaugeworks.operators.aggregates import group_collect, merge_pages
from gaugeworks.operators.relational import filter_equals, filter_range
from gaugeworks.plans.workspace import freeze, scratch_path
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.delimited import extract_fields
from gaugeworks.sources.files import write_text
from gaugeworks.sources.tables import read_table
from gaugeworks.sources.versions import VersionedFolder

# Expected field count per airport record, and zero-based indices of the fields to extract.
RECORD_WIDTH = 12
FIELDS = {"name": 1, "city": 2, "country": 3, "latitude": 6}
UNITED_STATES = "United States"


def parse_airports(lines: DataFrame) -> DataFrame:
    """Parse and materialize airport records, dropping malformed lines and logging their count."""
    records = freeze(extract_fields(lines, RECORD_WIDTH, FIELDS).drop("line"))
    log_metrics("airport_lines", n_malformed=records.filter("NOT well_formed").count())
    return (
        records.filter("well_formed")
        .drop("well_formed")
        .withColumn("latitude", parse_plain_decimal("latitude"))
    )


def _read_airports(spark: SparkSession, tables: str) -> DataFrame:
    return parse_airports(read_table(spark, tables, "airport_lines"))


def extract_country(
    airports: DataFrame, output: str, country: str = UNITED_STATES
) -> DataFrame:
    """Return the airports in ``country`` and write them as ``name, city`` lines."""
    country_airports = filter_equals(airports, "country", country)
    write_text(country_airports, output, F.concat_ws(", ", "name", "city"))
    return country_airports


def airports_in_usa(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """The name and city of every airport in the United States."""
    us_airports = extract_country(
        _read_airports(spark, tables), output or scratch_path(spark, "airports-in-usa")
    )
    return us_airports.select("line_id", "name", "city")


def airports_by_latitude(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    north_of: float = 40.0,
    single_file: bool = False,
) -> DataFrame:
    """Return the airports north of a latitude and publish them as ``name, latitude`` lines.

    Each run publishes a new version of ``output`` that supersedes the previous version.
    """
    northern_airports = filter_range(
        _read_airports(spark, tables), "latitude", low=north_of, inclusive=False
    )
    versioned_output = VersionedFolder(
        spark, output or scratch_path(spark, "airports-by-latitude")
    )
    line = F.concat_ws(", ", "name", "latitude")
    published_path = versioned_output.publish(
        lambda path: write_text(northern_airports, path, line, single_file)
    )
    log_metrics("airports_by_latitude", published=published_path)
    return northern_airports.select("line_id", "name", "city", "latitude")


def airports_country_pairs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Each airport with its country in upper case and whether it lies outside the United States.

    Writes all pairs to ``output/upper_case`` and the foreign ones to ``output/outside_usa``.
    """
    output = output or scratch_path(spark, "airport-countries")
    airports = _read_airports(spark, tables).select(
        "line_id", "name", "country", F.upper("country").alias("country_upper")
    )
    write_text(
        airports,
        f"{output}/upper_case",
        F.format_string("(%s,%s)", "name", "country_upper"),
    )
    non_us_airports = filter_equals(airports, "country", UNITED_STATES, negate=True)
    write_text(
        non_us_airports,
        f"{output}/outside_usa",
        F.format_string("(%s,%s)", "name", "country"),
    )
    return airports.withColumn("outside_usa", F.col("country") != UNITED_STATES)


def airport_pages_by_country(
    spark: SparkSession, tables: str, page_size: int = 1000
) -> DataFrame:
    """Collect sorted airport names by country into pages of at most ``page_size`` names."""
    pages = group_collect(
        _read_airports(spark, tables), "country", "name", page_size, row_id="line_id"
    )
    return pages.withColumnRenamed("values", "names")


def airports_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Collect sorted airport names into one row per country. For large groups, use :func:`airport_pages_by_country`."""
    grouped = merge_pages(
        group_collect(
            _read_airports(spark, tables), "country", "name", row_id="line_id"
        ),
        "country",
    )
    return grouped.select(
        "country",
        F.col("values").alias("names"),
        F.size("values").cast("bigint").alias("n_airports"),
    )


_AIRPORTS_SQL = f"""
WITH airports AS (
    SELECT line_id, f[2] AS name, f[3] AS city, f[4] AS country,
           CASE WHEN regexp_full_match(f[7], '-?[0-9]+([.][0-9]+)?') THEN f[7]::DOUBLE END AS latitude
    FROM (SELECT line_id, {csv_fields_sql(12)} AS f FROM airport_lines) WHERE f IS NOT NULL)"""

AIRPORTS_IN_USA_SQL = f"{_AIRPORTS_SQL} SELECT line_id, name, city FROM airports WHERE country = 'United States'"

AIRPORTS_BY_LATITUDE_SQL = f"{_AIRPORTS_SQL} SELECT line_id, name, city, latitude FROM airports WHERE latitude > 40"

AIRPORTS_COUNTRY_PAIRS_SQL = f"""{_AIRPORTS_SQL}
SELECT line_id, name, country, upper(replace(country, 'ß', 'ss')) AS country_upper,
       country <> 'United States' AS outside_usa
FROM airports"""

AIRPORT_PAGES_BY_COUNTRY_SQL = f"""{_AIRPORTS_SQL}
SELECT country, page, list(name ORDER BY name) AS names
FROM (SELECT *, (row_number() OVER (PARTITION BY country ORDER BY name) - 1) // 1000 AS page FROM airports)
GROUP BY ALL"""

AIRPORTS_BY_COUNTRY_SQL = f"""{_AIRPORTS_SQL}
SELECT country, list(name ORDER BY name) AS names, count(*) AS n_airports FROM airports GROUP BY country"""
