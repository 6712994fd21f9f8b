import json
import random
from datetime import datetime
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillhouse.functions import money, text, times
from tillhouse.functions.strict_json import is_json_object, json_type, parse_object
from tillhouse.schemas import DOUBLE, LONG, TEXT, nullable_struct
from tillhouse.session import create_literal_df

# Synthetic inputs that are deliberately not a single valid JSON object.
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"text"',
    "[{}]",
    "<html></html>",
    '{"a": [1, 2',
    '{"a": 1,}',
    "{'a': 1}",
    "{a: 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "\\q"}',
    '{"a": "raw\nbreak"}',
    "{} trailing",
    "{}{}",
    "{},{}",
    "{}]}",
    '{},{"frame_marker":"0"}]}',
    '{"users":[{"id":1}]}],"items":[{"users":[{"id":2}]}',
    '{}],"items":[{},{"users":[{"id":2}]}',
]


def evaluate(spark, data_type, inputs, expression):
    df = create_literal_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@given(
    st.lists(
        st.decimals(min_value=-(10**8), max_value=10**8, places=6),
        min_size=1,
        max_size=200,
    )
)
def test_money_sum_matches_decimal_arithmetic(spark, amounts):
    assert evaluate(spark, "double", map(float, amounts), money.money_sum("value")) == [
        sum(amounts)
    ]


def test_money_sum_does_not_accumulate_floating_point_error(spark):
    assert spark.range(3_000_000).agg(money.money_sum(F.lit(1234.56))).first()[
        0
    ] == Decimal("3703680000")


def test_money_sum_defers_rounding_and_handles_large_amounts(spark):
    assert (
        spark.range(300_000)
        .agg(money.to_report_amount(money.money_sum(F.lit(1 / 3))))
        .first()[0]
        == 100_000.00
    )
    amounts = [1e19, 9e18, 0.25, -4e-7, None]
    assert evaluate(spark, "double", amounts, money.money_sum("value")) == [
        Decimal("19000000000000000000.2499996")
    ]


def test_half_cent_rounds_away_from_zero(spark):
    amounts = [1.005, -1.005, 2.675, 1.004999, None]
    assert evaluate(
        spark,
        "double",
        amounts,
        money.to_report_amount(money.to_money_decimal("value")),
    ) == [1.01, -1.01, 2.68, 1.0, None]


def test_label_normalizes_only_case_and_surrounding_spaces(spark):
    inputs = [" Café ", "a  b", "\tTab", " ", "", None]
    expected = ["café", "a  b", "\ttab", "unknown", "unknown", "unknown"]
    assert evaluate(spark, "string", inputs, text.label("value")) == expected


def test_words_tokenizes_unicode_text(spark):
    assert evaluate(
        spark, "string", ["Twin-Чайник 2L!", None], text.words("value")
    ) == [["twin", "чайник", "2l"], []]


def test_time_functions_ignore_session_time_zone(spark_at_scale):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2025, 3, 9, 6),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    expected_slots = [
        datetime(2025, 3, 9),
        datetime(2025, 3, 9, 6),
        datetime(1969, 12, 31, 18),
    ]
    assert (
        evaluate(spark_at_scale, "timestamp_ntz", timestamps, times.slot_start("value"))
        == expected_slots
    )
    epoch_micros = evaluate(
        spark_at_scale, "timestamp_ntz", timestamps, times.epoch_micros("value")
    )
    assert list(map(times.from_micros, epoch_micros)) == timestamps


def test_iso_timestamps_are_parsed_as_utc(spark_at_scale):
    inputs = [
        "2025-03-09T02:30:00.000001Z",
        "2025-03-09 02:30:00.000001",
        "2025-03-08T21:30:00.000001-05:00",
    ]
    inputs += ["soon", None]
    parsed = evaluate(spark_at_scale, "string", inputs, times.parse_utc(F.col("value")))
    assert parsed == [datetime(2025, 3, 9, 2, 30, 0, 1)] * 3 + [None, None]


def test_is_json_object_accepts_only_single_valid_object(spark):
    valid_objects = [
        "{}",
        ' \n{"a": [1, {"b": "}]"}]}\r\n',
        '{"a": 1, "a": 2}',
        '{"end_marker": [], "damage": 1, "items": 2}',
    ]
    results = evaluate(
        spark,
        "string",
        valid_objects + INVALID_JSON_OBJECTS,
        is_json_object(F.col("value")),
    )
    assert results == [True] * len(valid_objects) + [False] * len(INVALID_JSON_OBJECTS)


def test_is_json_object_matches_stdlib_parser_on_fuzzed_pages(spark):
    def mutate_payload(rng):
        start = rng.randrange(len(valid_payload) + 1)
        inserted_text = rng.choice(["", *'{}[]",:\\ \n0e.-tx'])
        num_removed = rng.choice([0, 1, 2, len(valid_payload)])
        return (
            valid_payload[:start] + inserted_text + valid_payload[start + num_removed :]
        )

    def is_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    valid_payload = json.dumps(
        {
            "users": [{"id": -10, "a": [1.5e3, True, None, {}], "name": 'é"\\\n'}],
            "total": 0,
        }
    )
    pages = [mutate_payload(random.Random(seed)) for seed in range(3000)]
    assert evaluate(spark, "string", pages, is_json_object(F.col("value"))) == list(
        map(is_object, pages)
    )


def test_parse_object_enforces_schema_types(spark):
    schema = nullable_struct(id=LONG, price=DOUBLE, place=nullable_struct(city=TEXT))
    cases = {
        '{"id": 9007199254740993, "price": 2, "place": {"city": "K\\u00f6ln\\n"}}': (
            2**53 + 1,
            2.0,
            ("Köln\n",),
        ),
        '{"id": null, "place": {"city": null, "zip": 7}, "ID": "x"}': (
            None,
            None,
            (None,),
        ),
        '{"place": {"city": "null"}}': (None, None, ("null",)),
        '{"id": 1.5}': None,
        '{"id": "1"}': None,
        '{"id": 99999999999999999999}': None,
        '{"price": "2"}': None,
        '{"price": "NaN"}': None,
        '{"place": []}': None,
        '{"place": {"city": 7}}': None,
        '{"place": {"city": true}}': None,
        '{"place": {"city": {"name": "x"}}}': None,
    }
    assert evaluate(
        spark, "string", cases, parse_object(F.col("value"), schema)
    ) == list(cases.values())


def test_json_type_classifies_values(spark):
    cases = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e99": "number",
        "true": "boolean",
    }
    cases |= {'{"a": [1]}': "object", "[]": "array", "null": "null"}
    assert evaluate(spark, "string", cases, json_type(F.parse_json("value"))) == list(
        cases.values()
    )
