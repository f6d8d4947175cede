from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import ArrayType, BooleanType, DateType, DecimalType, IntegerType

from devigil.functions import dates
from devigil.functions.casts import compact_date, safe_cast
from devigil.functions.json_text import (
    array_elements,
    is_json,
    parse_json_object,
    get_json_string,
    get_json_string_array,
)
from devigil.functions.lists import chained
from devigil.functions.logic import equals, is_false_or_null
from devigil.functions.patterns import (
    all_that_hold,
    literal_at_index,
    first_that_holds,
    build_like_sql,
)
from devigil.functions.sql_functions import SqlFunction
from devigil.functions.text import (
    hashed_key,
    join_items,
    piece,
    split_items,
    title_case,
)
from devigil.sources.schemas import TEXT, record
from tests.support import evaluate_expression


def assert_maps(spark, sql_type, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, sql_type, cases, expression)))
        == cases
    )


def test_compact_date_accepts_only_valid_yyyymmdd(spark):
    invalid = [
        "20230229",
        "2024011",
        "202401011",
        " 20240101",
        "20240101\n",
        "2024-1-1",
        "00000101",
        "",
        None,
    ]
    assert_maps(
        spark,
        "string",
        compact_date,
        {"20240229": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            IntegerType(),
            {
                "03": 3,
                " -2\t": -2,
                "+7": 7,
                "2.5": None,
                "": None,
                "2147483648": None,
                "1e2": None,
            },
        ),
        (
            BooleanType(),
            {"TRUE": True, "false": False, "y": None, "1": None, " true": None},
        ),
        (
            DateType(),
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024": None,
                "2024-1-1": None,
            },
        ),
        (
            DecimalType(4, 2),
            {
                "1.5": Decimal("1.50"),
                ".25": Decimal("0.25"),
                "1.234": None,
                "100": None,
                ".": None,
            },
        ),
    ],
)
def test_safe_cast_returns_null_for_invalid_values(spark, data_type, cases):
    assert_maps(spark, "string", lambda text: safe_cast(text, data_type), cases)


def test_title_case_capitalizes_after_punctuation_except_apostrophes(spark):
    cases = {
        "PRO/MAX D'OR": "Pro/Max D'or",
        "a- b--c": "A- B--C",
        "2ND\nÉLAN·X": "2nd\nÉlan·x",
        "": "",
        None: None,
    }
    cases |= {"ǆem ǅEM": "Ǆem Ǆem", "ßeta": "SSeta", "PLAIN  o'x": "Plain  O'x"}
    assert_maps(spark, "string", title_case, cases)


def test_join_and_split_round_trip_splits_embedded_commas(spark):
    arrays = [["a", None, " b, c"], [], None]
    assert evaluate_expression(
        spark, "array<string>", arrays, lambda items: split_items(join_items(items))
    ) == [
        ["a", "", "b", "c"],
        [""],
        None,
    ]


def test_chained_skips_null_arrays_and_preserves_null_elements(spark):
    assert evaluate_expression(
        spark, "array<array<int>>", [[[1, None], None, [2]], None], chained
    ) == [[1, None, 2], []]


def test_piece_supports_positive_and_negative_positions(spark):
    def extract_parts(text):
        return array(*[piece(text, "/", position) for position in (1, -1, 4)])

    assert_maps(spark, "string", extract_parts, {"a/b/c": ["a", "c", ""]})


def test_hashed_key_treats_null_as_empty_string(spark):
    null_hash, empty_hash, nonempty_hash = evaluate_expression(
        spark, "string", [None, "", "x"], lambda text: hashed_key(text, lit(1))
    )
    assert null_hash == empty_hash != nonempty_hash


@pytest.mark.parametrize(
    "text", ["a_c", "a\\c", "it's", "${env:HOME}", "[a].*", "a\nc", "\\u0041"]
)
def test_like_pattern_treats_only_percent_as_wildcard(spark, text):
    case_expr = first_that_holds(
        [(build_like_sql("value", f"{text}%"), text)], "'none'"
    )
    assert_maps(
        spark,
        "string",
        lambda _: case_expr,
        {text: text, f"{text}\n!": text, "abc": "none", "A": "none"},
    )


def test_empty_rules_return_defaults(spark):
    defaults_expr = struct(
        first_that_holds([], "7"), all_that_hold([]), literal_at_index([], lit(0))
    )
    assert evaluate_expression(spark, "int", [1], lambda _: defaults_expr) == [
        (7, [], None)
    ]


def test_null_fails_condition_and_equals_null_only_when_null_safe(spark):
    def build_predicates(value):
        return array(
            is_false_or_null(value > 0),
            equals(value, value),
            equals(value, value, null_safe=True),
        )

    assert_maps(
        spark,
        "int",
        build_predicates,
        {1: [False, True, True], None: [True, None, True]},
    )


def test_counts_period_boundaries_rather_than_elapsed_periods(spark):
    def count_boundaries(start):
        end = dates.literal(datetime(2024, 1, 1))
        return array(
            *[
                dates.count_period_boundaries(part, start, end)
                for part in dates.DATE_PARTS
            ]
        )

    cases = {
        datetime(2023, 12, 31, 23, 59, 59, 999999): [1] * 8,
        datetime(2024, 1, 1, 0, 0, 0, 999999): [0] * 8,
        datetime(2024, 2, 1): [-31 * 86400, -31 * 1440, -31 * 24, -31, -4, -1, 0, 0],
    }
    assert_maps(spark, "timestamp_ntz", count_boundaries, cases)


def test_date_period_offsets_and_boundaries(spark):
    def get_period_dates(day):
        period_ends = [
            dates.period_end(part, day) for part in ("week", "month", "quarter", "year")
        ]
        return array(
            dates.add_periods("month", 1, day),
            dates.reporting_week_start(day),
            *period_ends,
        ).cast("array<string>")

    expected = [
        "2024-02-29",
        "2024-01-28",
        "2024-02-04",
        "2024-01-31",
        "2024-03-31",
        "2024-12-31",
    ]
    assert_maps(spark, "date", get_period_dates, {date(2024, 1, 31): expected})


def test_timestamp_functions_ignore_session_time_zone_dst_gap(spark):
    def add_hour_and_format(timestamp):
        return dates.format_timestamp(dates.add_periods("hour", 1, timestamp))

    cases = {
        datetime(2024, 3, 10, 1, 30): "2024-03-10 02:30:00.000000",
        datetime(2024, 3, 10, 2, 30, 0, 120000): "2024-03-10 03:30:00.120000",
    }
    assert_maps(spark, "timestamp_ntz", add_hour_and_format, cases)


def test_rejects_unknown_date_part(spark):
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_start("fortnight", col("day"))


def test_json_array_parsing_validates_entire_input(spark):
    # The malformed JSON strings are synthetic test data.
    malformed = ['[{"a": 1}] x', "[][]", '[{"a": 1}', "[{'a': 1}]", "[NaN]"]
    malformed += ["[1],[2]", "[1]] x", "[1,]", '["\\x"]', "", None]
    cases = {
        '[{"a": 1, "A": 2}]': ['{"a":1,"A":2}'],
        '[7, null, "7", ["x"], {"k" : "v:"}]': [
            "7",
            "null",
            '"7"',
            '["x"]',
            '{"k":"v:"}',
        ],
        '["{}", {}]': ['"{}"', "{}"],
        " [\n] ": [],
        **dict.fromkeys([*malformed, '{"a": 1}', '"[]"', "null"]),
    }
    assert_maps(spark, "string", array_elements, cases)
    assert_maps(
        spark,
        "string",
        is_json,
        {'{"a": 1}': True, '{},"x":1': False, **dict.fromkeys(malformed, False)},
    )


def test_json_type_mismatch_does_not_affect_other_values(spark):
    digits = "1234567890" * 4
    cases = {
        '{"a": 1, "A": 2, "other": {}}': ("1", None),
        '{"b": "[1]", "a": "x"}': ("x", None),
        f'{{"b": [1, {{}}, 2], "x": 1, "x": 2, "a": {digits}}}': (digits, [1, None, 2]),
        '{"b": [[]], "a": {"k": "\'v\\""}}': ('{"k":"\'v\\""}', [None]),
        **dict.fromkeys(["7", "null", '"{}"', '[{"a": 1}]', None]),
    }
    assert_maps(
        spark,
        "string",
        lambda text: parse_json_object(
            text, record(a=TEXT, b=ArrayType(IntegerType()))
        ),
        cases,
    )


def test_json_paths_extract_only_strings_and_arrays(spark):
    cases = {
        '{"a": {"b": "\\u00e9\\""}}': ('é"', None),
        '{"a": {"b": ["x", 1, null, ["y"], ""]}}': (None, ["x", None, None, None, ""]),
        '{"a": {"b": "[]"}}': ("[]", None),
        **dict.fromkeys(['{"a": {"b": 1}}', '{"a": {"B": "x"}}'], (None, None)),
        **dict.fromkeys(['{"a": "{\\"b\\": []}"}', '{"a": [{"b": []}]}'], (None, None)),
    }
    assert_maps(
        spark,
        "string",
        lambda text: struct(
            get_json_string(text, "ab"), get_json_string_array(text, "ab")
        ),
        cases,
    )


def test_sql_function_can_be_called_and_redefined(spark):
    for body, expected in (("a + b", 5), ("a * b", 6)):
        SqlFunction("combined", {"a": "int", "b": "int"}, "int", body).register(spark)
        assert spark.sql("SELECT combined(2, 3)").first() == (expected,)


@pytest.mark.parametrize(
    "options", [{"kind": "aggregate"}, {"language": "python"}, {"name": "two words"}]
)
def test_rejects_unsupported_sql_function_definitions(spark, options):
    with pytest.raises(ValueError):
        SqlFunction(
            **{"name": "f", "arguments": {}, "returns": "int", "body": "1", **options}
        ).register(spark)
