"""Jobs that process the people table and its JSON profile column."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.functions.arrays import row_to_map
from gaugeworks.functions.json_text import extract_json_fields, parse_json_object
from gaugeworks.operators.joins import JOIN_TYPES, equi_join
from gaugeworks.operators.mapping import map_batches, map_records
from gaugeworks.operators.relational import union_tagged
from gaugeworks.plans.workspace import freeze, scratch_path
from gaugeworks.sources.catalog import sql_query
from gaugeworks.sources.files import (
    as_struct,
    infer_json_schema,
    with_distinct_names,
    write_parquet,
    write_text,
)
from gaugeworks.sources.tables import read_table

PROFILE_SCHEMA = "k string, v string, address struct<city: string, state: string>"

TEENAGERS_QUERY = """
SELECT person_id, concat('Name: ', full_name) AS caption, age, profile.address.city, profile.address.state
FROM stored_people WHERE age BETWEEN 13 AND 19"""


def json_field_extract(
    spark: SparkSession, tables: str, keys: tuple[str, ...] = ("k", "v")
) -> DataFrame:
    """Extract top-level fields from each person's JSON profile as string columns."""
    return read_table(spark, tables, "people").select(
        "person_id", "username", extract_json_fields("profile", keys)
    )


def caption_people(people: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a caption and next year's age for each person in an Arrow batch."""
    caption = pc.binary_join_element_wise("Name: ", people["full_name"], "")
    return {
        "person_id": people["person_id"],
        "caption": caption,
        "next_age": pc.add(people["age"].cast(pa.int64()), 1),
    }


def record_function_map(
    spark: SparkSession,
    tables: str,
    function: Callable = caption_people,
    schema: str = "person_id bigint, caption string, next_age bigint",
    batched: bool = True,
) -> DataFrame:
    """Apply ``function`` to each person's id, name and age. The default function builds captions.

    The function receives an Arrow batch or, if ``batched`` is false, a single record as a dictionary.
    """
    people = read_table(spark, tables, "people").select("person_id", "full_name", "age")
    return (map_batches if batched else map_records)(people, function, schema)


def people_follow_joins(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Join people to their followers with all four join types, writing each result to ``output/<join_type>``.

    Only the full outer join is computed, since the other three are subsets of it.
    """
    output = output or scratch_path(spark, "follow-joins")
    people = read_table(spark, tables, "people").select("person_id", "age")
    edges = read_table(spark, tables, "followers").select("followed_id", "follower_id")
    full_df = freeze(equi_join(people, edges, {"person_id": "followed_id"}, "full"))
    joins = {
        how: full_df.filter(F.col("matched").isin(sides)).drop("matched")
        for how, sides in JOIN_TYPES.items()
    }
    for how, df in joins.items():
        write_text(
            df,
            f"{output}/{how}",
            F.array_join(F.array(*df.columns).cast("array<string>"), ",", ""),
        )
    return union_tagged("join_kind", **joins)


def infer_profile_schema(people: DataFrame) -> StructType:
    """Infer the nested profile schema by reading all profiles as JSON Lines."""
    jsonl_path = scratch_path(people.sparkSession, "profiles")
    write_text(
        people.dropna(subset=["profile"]),
        jsonl_path,
        F.translate("profile", "\r\n", "  "),
    )
    return infer_json_schema(people.sparkSession, jsonl_path)


def people_json_to_parquet(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    statement: str = TEENAGERS_QUERY,
    infer_schema: bool = False,
) -> DataFrame:
    """Write people to Parquet with their profiles parsed into structs, then run a SQL query on the written data.

    The query can reference the view ``stored_people`` (``global_temp.stored_people`` in other sessions)
    or read the files directly. Each stored row also has a ``name_and_age`` map column.
    """
    people = read_table(spark, tables, "people")
    schema = infer_profile_schema(people) if infer_schema else as_struct(PROFILE_SCHEMA)
    profile = parse_json_object("profile", schema).cast(with_distinct_names(schema))
    nested_df = people.withColumns(
        {"profile": profile, "name_and_age": row_to_map("full_name", "age")}
    )
    stored_df = write_parquet(nested_df, output or scratch_path(spark, "people"))
    return sql_query(spark, statement, {"stored_people": stored_df}, shared=True)


_PROFILES_SQL = "WITH profiles AS (SELECT *, CASE WHEN json_valid(profile) THEN profile END AS body FROM people)"

JSON_FIELD_EXTRACT_SQL = f"""{_PROFILES_SQL}
SELECT person_id, username, json_extract_string(body, '$.k') AS k, json_extract_string(body, '$.v') AS v
FROM profiles"""

RECORD_FUNCTION_MAP_SQL = "SELECT person_id, 'Name: ' || full_name AS caption, age::BIGINT + 1 AS next_age FROM people"

PEOPLE_JSON_TO_PARQUET_SQL = f"""{_PROFILES_SQL}
SELECT person_id, 'Name: ' || full_name AS caption, age, json_extract_string(body, '$.address.city') AS city,
       json_extract_string(body, '$.address.state') AS state
FROM profiles WHERE age BETWEEN 13 AND 19"""

PEOPLE_FOLLOW_JOINS_SQL = " UNION ALL ".join(f"""
SELECT '{how}' AS join_kind, person_id, age, followed_id, follower_id
FROM people {how} JOIN followers ON person_id = followed_id""" for how in JOIN_TYPES)
