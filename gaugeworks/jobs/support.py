"""What several jobs have in common."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.learning.fitting import NoTrainingData
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.files import from_rows

Job = Callable[..., DataFrame]

_CSV_FIELD_SQL = r'("(?:[^"]|"")*"|[^",\r\n]*)'
NON_BLANK_SQL = r"'[^ \t\n\v\f\r]+'"

WORDS_OF_LINE_SQL = "CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END"


def csv_fields_sql(width: int) -> str:
    """SQL for the unquoted fields of ``line``; null unless it is a record of that many."""
    return f"""CASE WHEN regexp_full_match(line, '{_CSV_FIELD_SQL}(?:,{_CSV_FIELD_SQL}){{{width - 1}}}')
        THEN list_transform(regexp_extract_all(line || ',', '{_CSV_FIELD_SQL},', 1),
                            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


def empty_without_training_data(schema: str) -> Callable[[Job], Job]:
    """Let a job report the fact and return no rows of ``schema`` when it has nothing to learn from."""

    def decorate(job: Job) -> Job:
        @functools.wraps(job)
        def guarded(
            spark: SparkSession, *arguments: object, **options: object
        ) -> DataFrame:
            try:
                return job(spark, *arguments, **options)
            except NoTrainingData as reason:
                log_metrics(job.__name__, skipped=str(reason))
                return from_rows(spark, [], schema)

        return guarded

    return decorate
