"""Edge-case tests for column expressions."""

import math
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.functions import arrays, distributions, numbers, text, times, vectors
from gaugeworks.functions.json_text import extract_json_fields
from tests.comparison import assert_rows_equal, physical_plan


@pytest.fixture
def check(frame):
    """Return a helper that checks an expression on column ``x`` against (input, expected) pairs."""

    def assert_expression(
        data_type: str, expression, *cases: tuple, tolerance: float = 1e-9
    ) -> None:
        df = frame(
            f"n int, x {data_type}", *[(n, value) for n, (value, _) in enumerate(cases)]
        )
        assert_rows_equal(
            df.select("n", expression),
            [(n, expected) for n, (_, expected) in enumerate(cases)],
            tolerance,
        )

    return assert_expression


def test_parse_plain_decimal_rejects_other_formats(check):
    invalid = ["", " 1", "1\n", "1.", ".5", "+1", "1e3", "NaN", "1d", "٣", None]
    check(
        "string",
        numbers.parse_plain_decimal("x"),
        ("-007.50", -7.5),
        *[(value, None) for value in invalid],
    )


def test_is_finite_safe_divide_and_clamp(check):
    check(
        "double",
        numbers.is_finite("x"),
        (0.0, True),
        (math.nan, False),
        (-math.inf, False),
        (None, False),
    )
    check("double", numbers.safe_divide("x", "x"), (2.0, 1.0), (0.0, 0.0))
    check(
        "double",
        numbers.clamp("x", 0.0, 1.0),
        (-1.0, 0.0),
        (0.5, 0.5),
        (2.0, 1.0),
        (None, None),
    )


def test_tokenizers_handle_repeated_and_trailing_delimiters(check):
    check(
        "string",
        text.split_words("x"),
        ("", [""]),
        ("  ", []),
        (" a  b\tc ", ["", "a", "", "b\tc"]),
        (None, None),
    )
    check(
        "string",
        text.tokenize("x"),
        ("A\tÉ\n", ["a", "é"]),
        ("a\u00a0b", ["a\u00a0b"]),
        ("\t", []),
    )
    check("string", text.regex_tokenize("x", r"\W"), ("A,,b_1 ", ["a", "b_1"]))


def test_ngrams_and_stop_words(check):
    check(
        "array<string>",
        text.ngrams("x", 3),
        (list("abcd"), ["a b c", "b c d"]),
        (["a", "b"], []),
        ([], []),
    )
    check(
        "array<string>",
        text.remove_stop_words("x", ["The"]),
        (["a", "the", "a"], ["a", "a"]),
    )


def test_week_start(check):
    check(
        "string",
        times.week_start("x"),
        ("2018-10-05 13:00:00", "2018-10-01 00:00:00"),
        ("2018-10-08", "2018-10-08 00:00:00"),
        ("2023-01-01 x", "2022-12-26 00:00:00"),
        *[
            (value, None)
            for value in ("2023-02-29", "2023-1-1", "0000-01-01", "", None)
        ],
    )


def test_iso_to_epoch_and_interval_start(check):
    offset_cases = [
        (value, 1509633600)
        for value in ("2017-11-02T14:40:00Z", "2017-11-02T09:10:00-05:30")
    ]
    check(
        "string",
        times.iso_to_epoch("x"),
        *offset_cases,
        ("2017-11-02T14:40:00", None),
        ("2017-11-02T25:40:00Z", None),
    )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=UTC)
    check("timestamp", F.unix_seconds(times.interval_start("x", 5)), (before_epoch, -5))


def test_json_numbers_are_in_plain_notation(check):
    plain = [
        "1.0",
        "3",
        "27.75",
        "12345678.5",
        "-100000000.0",
        "0.00001",
        "-0.000125",
        "1" * 30,
    ]
    plain += ["12345678901234567890.5", "0.1000000000000000055511", "-0.0"]
    normalised = {
        "1.250e3": "1250.0",
        "-12E-4": "-0.0012",
        "2.50": "2.5",
        "1e+400": f"1{'0' * 400}.0",
    }
    check(
        "string",
        extract_json_fields("x", ["v"]),
        *[(f'{{"v": {value}}}', value) for value in plain],
        *[
            (f'{{"a\\"1": [0.5, "2\\\\"], "v": {value}}}', expected)
            for value, expected in normalised.items()
        ],
        ('{"v": 1e999999999}', "1e999999999"),
        ('{"v": "1.0E5"}', "1.0E5"),
    )


def test_array_grouping_and_reshaping(check, frame):
    check(
        "array<string>",
        arrays.value_counts("x"),
        ([None, "a", "a", "b"], [(None, 1), ("a", 2), ("b", 1)]),
        ([], []),
    )
    check(
        "array<int>",
        arrays.group_sorted_by_key("x", lambda item: item > 1),
        ([0, 1, 2], [[0, 1], [2]]),
    )
    check(
        "array<int>",
        arrays.deduplicate_sorted("x", lambda item: item > 1),
        ([0, 1, 2, 3], [0, 2]),
    )
    pairs_df = frame(
        "k array<string>, v array<int>", (["a", "b"], [1]), (["c"], [2, 3]), (None, [4])
    )
    assert_rows_equal(
        pairs_df.select(arrays.zip_explode("k", "v")), [("a", 1), ("c", 2)]
    )
    person_df = frame("name string, age int", ("A", None))
    assert person_df.select(arrays.row_to_map("name", "age")).first()[0] == {
        "name": "A",
        "age": None,
    }


def test_is_valid_vector_requires_expected_length_and_finite_values(check):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    check(
        "array<double>",
        vectors.is_valid_vector("x", 2),
        ([0.0, -1.0], True),
        *[(value, False) for value in invalid],
    )


def test_vector_arithmetic(check, frame):
    check(
        "array<double>",
        vectors.normalize("x", 3),
        ([3.0, -4.0], [3 / 91 ** (1 / 3), -4 / 91 ** (1 / 3)]),
        ([0.0] * 2,) * 2,
    )
    check(
        "array<double>",
        vectors.polynomial_expand("x", 3, 2),
        ([2.0, 3.0, 5.0], [2.0, 4.0, 3.0, 6.0, 9.0, 5.0, 10.0, 15.0, 25.0]),
    )
    dct_df = frame("x array<double>", [1.0, -2.0, 7.0]).select(
        vectors.dct("x", 3).alias("x")
    )
    assert_rows_equal(
        dct_df.select(vectors.dct("x", 3, inverse=True)), [([1.0, -2.0, 7.0],)]
    )


@pytest.mark.parametrize("width", [vectors.MAX_UNROLLED_WIDTH, 2000])
def test_dot_product_and_distance_on_narrow_and_wide_vectors(frame, width):
    a, b = np.random.default_rng(0).normal(size=(2, width))
    df = frame("a array<double>, b array<double>", (a.tolist(), b.tolist()))
    exprs = (
        vectors.dot("a", b, 1.0),
        vectors.dot_product("a", "b", width),
        vectors.squared_distance("a", "b", width),
    )
    assert df.select(*exprs).first() == pytest.approx(
        (a @ b + 1, a @ b, (a - b) @ (a - b))
    )


def test_normal_cdf_is_accurate_in_tails_without_reflection(frame):
    df = frame(
        "x double", *np.linspace(-37, 9, 461).tolist(), math.inf, -math.inf
    ).repartition(2)
    result = df.select("x", distributions.normal_cdf("x"))
    assert all(
        math.isclose(p, math.erfc(-x / 2**0.5) / 2, rel_tol=2e-12)
        for x, p in result.collect()
    )
    assert "reflect" not in physical_plan(result)


def test_tail_probabilities_match_closed_forms(check):
    points = [0.0, 0.3, 1.0, 2.5, 40.0]
    check(
        "double",
        distributions.normal_cdf("x"),
        *[(x, math.erfc(-x / 2**0.5) / 2) for x in [-9.0, *points]],
    )
    check(
        "double",
        distributions.chi_square_sf("x", F.lit(2)),
        *[(x, math.exp(-x / 2)) for x in points],
    )
    check(
        "double",
        distributions.student_t_two_sided_p_value("x", F.lit(1)),
        *[(x, 1 - 2 * math.atan(x) / math.pi) for x in points],
        (None, None),
    )
    odd_numbers = np.arange(1, 400, 2)
    theta_series_cases = [
        (
            x,
            float(
                1
                - math.tau**0.5
                / x
                * np.exp(-((odd_numbers * math.pi / x) ** 2) / 8).sum()
            ),
        )
        for x in (0.1, 0.16, 0.5, 1.36)
    ]
    check("double", distributions.kolmogorov_sf("x"), *theta_series_cases)
