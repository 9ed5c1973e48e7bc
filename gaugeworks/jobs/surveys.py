"""Reports on CSV exports of the developer and makerspace surveys."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import parse_plain_decimal
from gaugeworks.jobs.support import csv_fields_sql
from gaugeworks.operators.aggregates import (
    compute_histogram,
    count_by,
    group_avg,
    compute_audit_counts,
)
from gaugeworks.operators.joins import (
    broadcast_lookup,
    prefix_join,
    shortest_prefix_lookup,
)
from gaugeworks.operators.ordering import with_row_number
from gaugeworks.operators.relational import conform_schema
from gaugeworks.plans.workspace import freeze
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.delimited import extract_fields
from gaugeworks.sources.tables import read_table

# Field count of each export, and zero-based indices of the fields to extract.
DEVELOPER_WIDTH = 16
DEVELOPER_FIELDS = {
    "country": 2,
    "age_midpoint": 6,
    "occupation": 9,
    "salary_midpoint": 14,
}
MAKERSPACE_WIDTH = 8
MAKERSPACE_FIELDS = {"timestamp": 0, "code": 4}

RESPONSE_SCHEMA = "line_id bigint, country string, occupation string, age_midpoint double, salary_midpoint double"
SALARY_BUCKET_WIDTH = 20_000


def _read_survey_lines(spark: SparkSession, tables: str, survey_name: str) -> DataFrame:
    return (
        read_table(spark, tables, "survey_lines")
        .filter(F.col("survey") == survey_name)
        .drop("survey")
    )


def _read_developer_records(spark: SparkSession, tables: str) -> DataFrame:
    """Read developer survey records with their fields as strings, excluding header rows."""
    records = extract_fields(
        _read_survey_lines(spark, tables, "developers"),
        DEVELOPER_WIDTH,
        DEVELOPER_FIELDS,
    )
    return records.filter(~F.col("country").eqNullSafe("country"))


def _cast_response_fields(records: DataFrame) -> DataFrame:
    string_cols = {
        name: F.nullif(name, F.lit("")) for name in ("country", "occupation")
    }
    return records.withColumns(
        string_cols
        | {
            name: parse_plain_decimal(name)
            for name in ("age_midpoint", "salary_midpoint")
        }
    )


def _read_responses(spark: SparkSession, tables: str) -> DataFrame:
    return _cast_response_fields(
        _read_developer_records(spark, tables).filter("well_formed")
    )


def survey_typed_responses(
    spark: SparkSession, tables: str, country: str = "Afghanistan"
) -> DataFrame:
    """Rank typed responses by descending salary, flagging respondents from ``country`` and those under 20."""
    records = freeze(
        _cast_response_fields(_read_developer_records(spark, tables)).drop("line")
    )
    log_metrics(
        "developer_lines", n_malformed=records.filter("NOT well_formed").count()
    )
    responses = conform_schema(
        records.filter("well_formed"), RESPONSE_SCHEMA
    ).withColumns(
        {
            "in_country": F.col("country").eqNullSafe(country),
            "under_20": F.coalesce(F.col("age_midpoint") < 20, F.lit(False)),
        }
    )
    return with_row_number(responses, [F.desc_nulls_last("salary_midpoint"), "line_id"])


def survey_group_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the response count and mean salary per occupation and per country in a single pass."""
    group_keys = [
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("group_value"))
        for name in ("occupation", "country")
    ]
    exploded_df = _read_responses(spark, tables).select(
        "salary_midpoint", F.inline(F.array(*group_keys))
    )
    return group_avg(exploded_df, "salary_midpoint", "dimension", "group_value").select(
        "dimension",
        "group_value",
        F.col("n_rows").alias("n_responses"),
        F.col("mean").alias("avg_salary"),
    )


def survey_salary_buckets(
    spark: SparkSession, tables: str, bucket_width: int = SALARY_BUCKET_WIDTH
) -> DataFrame:
    """Compute two salary histograms, one truncating and one rounding to a multiple of ``bucket_width``."""
    histogram = compute_histogram(
        _read_responses(spark, tables),
        "salary_midpoint",
        bucket_width,
        ("trunc", "round"),
    )
    return histogram.select(
        "mode", "bucket", F.col("n").alias("n_responses"), F.col("position").cast("int")
    )


def survey_scan_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count responses, Canadian responses, missing salaries, response characters and bytes, and malformed lines."""
    is_well_formed = F.col("well_formed")
    audit_counts = compute_audit_counts(
        _read_developer_records(spark, tables),
        is_well_formed,
        n_responses=is_well_formed,
        n_canada=F.col("country") == "Canada",
        n_missing_salary=F.col("salary_midpoint") == "",
        n_malformed=~is_well_formed,
    )
    return audit_counts.select(
        "n_responses",
        "n_canada",
        "n_missing_salary",
        "n_chars",
        "n_bytes",
        "n_malformed",
    )


def _read_makerspaces(spark: SparkSession, tables: str) -> DataFrame:
    records = extract_fields(
        _read_survey_lines(spark, tables, "makerspaces"),
        MAKERSPACE_WIDTH,
        MAKERSPACE_FIELDS,
    )
    return records.filter(F.col("timestamp") != "Timestamp").select("code")


def _count_makerspaces_by_region(
    makerspaces: DataFrame, tables: str, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    districts = read_table(makerspaces.sparkSession, tables, "postcode_districts")
    return count_by(
        join_fn(makerspaces, "code", districts, "postcode", "region"),
        "region",
        name="n_spaces",
    )


def makerspace_regions_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Count makerspaces per region, joining on the first token of each postcode and skipping empty postcodes."""
    makerspaces = _read_makerspaces(spark, tables).filter(F.col("code") != "")
    return _count_makerspaces_by_region(
        makerspaces.withColumn("code", F.substring_index("code", " ", 1)),
        tables,
        broadcast_lookup,
    )


def makerspace_regions_shortest_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Count makerspaces per region, using the shortest matching postcode prefix after removing whitespace."""
    makerspaces = _read_makerspaces(spark, tables).withColumn(
        "code", F.regexp_replace("code", r"\s+", "")
    )
    return _count_makerspaces_by_region(makerspaces, tables, shortest_prefix_lookup)


def makerspace_regions_prefix_join(spark: SparkSession, tables: str) -> DataFrame:
    """Count makerspaces per region using a postcode prefix join, counting each once per matching district."""
    return _count_makerspaces_by_region(
        _read_makerspaces(spark, tables), tables, prefix_join
    )


_RESPONSES_SQL = f"""
WITH records AS (SELECT line_id, line, {csv_fields_sql(16)} AS f FROM survey_lines WHERE survey = 'developers'),
responses AS (
    SELECT line_id, line, f, nullif(f[3], '') AS country, nullif(f[10], '') AS occupation,
           CASE WHEN regexp_full_match(f[7], '-?[0-9]+([.][0-9]+)?') THEN f[7]::DOUBLE END AS age_midpoint,
           CASE WHEN regexp_full_match(f[15], '-?[0-9]+([.][0-9]+)?') THEN f[15]::DOUBLE END AS salary_midpoint
    FROM records WHERE f[3] <> 'country')"""

SURVEY_TYPED_RESPONSES_SQL = f"""{_RESPONSES_SQL}
SELECT line_id, country, occupation, age_midpoint, salary_midpoint,
       coalesce(country = 'Afghanistan', false) AS in_country, coalesce(age_midpoint < 20, false) AS under_20,
       row_number() OVER (ORDER BY salary_midpoint DESC NULLS LAST, line_id) AS position
FROM responses"""

SURVEY_GROUP_REPORT_SQL = f"""{_RESPONSES_SQL}
SELECT 'occupation' AS dimension, occupation AS group_value, count(*) AS n_responses, avg(salary_midpoint) AS avg_salary
FROM responses GROUP BY occupation
UNION ALL SELECT 'country', country, count(*), avg(salary_midpoint) FROM responses GROUP BY country"""

SURVEY_SALARY_BUCKETS_SQL = f"""{_RESPONSES_SQL},
buckets AS (
    SELECT 'trunc' AS mode, trunc(salary_midpoint / 20000)::BIGINT * 20000 AS bucket FROM responses
    UNION ALL SELECT 'round', floor(salary_midpoint / 20000 + 0.5)::BIGINT * 20000 FROM responses)
SELECT mode, bucket, count(*) AS n_responses,
       row_number() OVER (PARTITION BY mode ORDER BY bucket NULLS FIRST)::INT AS position
FROM buckets GROUP BY mode, bucket"""

SURVEY_SCAN_AUDIT_SQL = f"""{_RESPONSES_SQL}
SELECT count(*) AS n_responses, count(*) FILTER (country = 'Canada') AS n_canada,
       count(*) FILTER (f[15] = '') AS n_missing_salary, coalesce(sum(length(line)), 0)::BIGINT AS n_chars,
       coalesce(sum(strlen(line)), 0)::BIGINT AS n_bytes, (SELECT count(*) FROM records WHERE f IS NULL) AS n_malformed
FROM responses"""

_SPACES_SQL = f"""
WITH spaces AS (
    SELECT line_id, f[5] AS code
    FROM (SELECT line_id, {csv_fields_sql(8)} AS f FROM survey_lines WHERE survey = 'makerspaces')
    WHERE f[1] <> 'Timestamp')"""

MAKERSPACE_REGIONS_LOOKUP_SQL = f"""{_SPACES_SQL}
SELECT if(postcode IS NULL, 'Unknown', region) AS region, count(*) AS n_spaces
FROM spaces LEFT JOIN postcode_districts ON postcode = split_part(code, ' ', 1) WHERE code <> '' GROUP BY 1"""

MAKERSPACE_REGIONS_SHORTEST_PREFIX_SQL = rf"""{_SPACES_SQL}
SELECT region, count(*) AS n_spaces FROM (
    SELECT if(postcode IS NULL, 'Unknown', region) AS region
    FROM (SELECT line_id, regexp_replace(code, '[ \t\n\v\f\r]', '', 'g') AS code FROM spaces)
    LEFT JOIN postcode_districts ON postcode <> '' AND starts_with(code, postcode)
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY length(postcode)) = 1)
GROUP BY region"""

MAKERSPACE_REGIONS_PREFIX_JOIN_SQL = f"""{_SPACES_SQL}
SELECT region, count(*) AS n_spaces
FROM spaces LEFT JOIN postcode_districts ON starts_with(code, postcode || ' ') GROUP BY region"""
