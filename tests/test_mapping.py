"""Test applying user-defined functions to records, batches and column values."""

import pyarrow.compute as pc
import pytest

from gaugeworks.jobs.people import record_function_map
from gaugeworks.operators.mapping import map_values
from tests.comparison import assert_rows_equal, physical_plan


def test_per_record_function_matches_batched_function(spark, make_tables):
    def enrich_person(person: dict) -> dict:
        name, age = person["full_name"], person["age"]
        return person | {
            "caption": name and f"Name: {name}",
            "next_age": age and age + 1,
        }

    tables_dir = make_tables(
        people=[
            {"person_id": 2**63 - 1, "full_name": " Zoë ", "age": 2**31 - 1},
            {"person_id": -1},
        ]
    )
    expected = [(2**63 - 1, "Name:  Zoë ", 2**31), (-1, None, None)]
    assert_rows_equal(record_function_map(spark, tables_dir), expected)
    assert_rows_equal(
        record_function_map(spark, tables_dir, enrich_person, batched=False), expected
    )


@pytest.mark.parametrize(
    ("function", "batched"),
    [(pc.utf8_upper, True), (lambda text: text and text.upper(), False)],
)
def test_map_values_applies_function_to_single_column(frame, function, batched):
    mapped_df = map_values(
        frame("text string", "é", None), function, ["text"], "upper", "string", batched
    )
    assert_rows_equal(mapped_df, [("é", "É"), (None, None)])
    assert "BatchEvalPython" not in physical_plan(mapped_df)
