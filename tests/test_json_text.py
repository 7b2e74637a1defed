import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adloom.functions import json_text
from tests.support import compact, evaluate_column_function

# Control characters are left out because their escapes may differ in the case of hex digits.
TEXTS = st.text(st.sampled_from('a "\\/:,[]{}é🔥\nu0D8.1'), max_size=8)
NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=6,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def member_a(text):
    return json_text.parse_json_fields(text, ["a"])["a"]


def test_preserves_number_formatting(spark):
    numbers = [
        "12.50",
        "17937310.5",
        "0.0000001",
        "1e3",
        "-0",
        "-2.0E-2",
        "123456789012345678901234567890",
    ]
    assert (
        evaluate_column_function(
            spark, member_a, [f'{{"a": {number} }}' for number in numbers]
        )
        == numbers
    )


def test_preserves_decimal_formatting_across_magnitudes(spark):
    integer_expr = "string(pmod(xxhash64(id), bigint(pow(10, id % 10))))"
    fraction_expr = (
        "lpad(string(pmod(hash(id), int(pow(10, id % 7)))), int(id % 9 + 1), '0')"
    )
    numbers_df = spark.range(100_000).selectExpr(
        f"concat({integer_expr}, '.', {fraction_expr}) AS number"
    )
    parsed_col = member_a(F.format_string('{"a":%s}', "number"))
    assert numbers_df.filter(~parsed_col.eqNullSafe(F.col("number"))).isEmpty()


def test_nested_values_are_compact_and_unescaped(spark):
    texts = [
        r'{"a": {"z" : [1.50, "\u00e9\/"], "y": null}}',
        r'{"a":["\ud83d\udd25","1.50"]}',
    ]
    assert evaluate_column_function(spark, member_a, texts) == [
        '{"z":[1.50,"é/"],"y":null}',
        '["🔥","1.50"]',
    ]


def test_literal_backslash_is_not_parsed_as_escape(spark):
    assert evaluate_column_function(spark, member_a, [r'{"a":"\\uD83D\\uDD25"}']) == [
        r"\uD83D\uDD25"
    ]


def test_long_value_is_not_truncated(spark):
    nested_json = compact(['\\"' * 200_000, *[1.25] * 100_000])
    assert evaluate_column_function(spark, member_a, [f'{{"a":{nested_json}}}']) == [
        nested_json
    ]


def test_returns_null_unless_input_is_single_json_object(spark):
    # Synthetic test data, deliberately malformed.
    invalid_texts = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1}}',
        '{"a":1,',
    ]
    invalid_texts += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,"b":[}',
        '[{"a":1}]',
        '{"a":1}],"x":[1',
        '{"a":1}],"closed":true} junk',
        '{"a":1}],"values":[{"a":2}',
        '{"a":1}]},"x":{"values":[1',
        "1",
        "null",
        "",
        None,
    ]
    actual = evaluate_column_function(
        spark,
        lambda text: json_text.parse_json_fields(text, ["a"]),
        [*invalid_texts, " {} "],
    )
    assert actual == [None] * len(invalid_texts) + [{"a": None}]


def _is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@HYPOTHESIS_SETTINGS
@given(
    st.lists(JSON_VALUES, min_size=10, max_size=20), st.randoms(use_true_random=True)
)
def test_object_validation_matches_python_json_on_fuzzed_input(spark, values, rng):
    # Synthetic test data, deliberately malformed.
    fragments = [*'{}[]",: \\1', "", '],"x":[', "]}}", '],"values":[', "null", ',"b":2']
    texts = []
    for text in [compact({"a": value, "b": value}) for value in values] * 40:
        for _ in range(rng.randrange(3)):
            pos = rng.choice([len(text), rng.randrange(len(text) + 1)])
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(2) :]
        texts.append(text)
    for schema in ("struct<a:string>", "struct<a:array<string>>", "map<string,string>"):
        actual = evaluate_column_function(
            spark, lambda col: json_text.parse_json(col, schema).isNotNull(), texts
        )
        assert [
            line
            for line, is_valid in zip(texts, actual)
            if is_valid != _is_json_object(line)
        ] == []


def test_type_mismatch_nulls_only_affected_field(spark):
    texts = ['{"a":"[1]","b":2}', '{"a":{"b":1},"b":2}', '{"a":[1],"b":2}']
    actual = evaluate_column_function(
        spark,
        lambda col: json_text.parse_json(col, "struct<a:array<string>,b:string>"),
        texts,
    )
    assert actual == [
        {"a": None, "b": "2"},
        {"a": None, "b": "2"},
        {"a": ["1"], "b": "2"},
    ]


def test_map_keys_are_case_sensitive_and_deduplicated(spark):
    actual = evaluate_column_function(
        spark,
        lambda col: F.map_keys(json_text.parse_json_map(col)),
        ['{"a":1,"A":2,"a":3}'],
    )
    assert actual == [["a", "A"]]


def test_non_object_elements_do_not_invalidate_array(spark):
    actual = evaluate_column_function(
        spark,
        lambda col: json_text.parse_object_array(col, "struct<a:string>")["a"],
        ['[1,{"a":2},[]]'],
    )
    assert actual == [[None, "2", None]]


@HYPOTHESIS_SETTINGS
@given(st.lists(JSON_VALUES, min_size=20, max_size=40))
def test_parsed_values_match_python_serialisation(spark, values):
    texts = [json.dumps({"a": value}, indent=1) for value in values]
    expected = [
        value if value is None or isinstance(value, str) else compact(value)
        for value in values
    ]
    assert evaluate_column_function(spark, member_a, texts) == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(JSON_VALUES, min_size=20, max_size=40))
def test_string_tagging_round_trip_is_lossless(spark, values):
    def round_trip(text):
        return json_text.untag_json(
            json_text.parse_json_array(json_text.tag_strings(text))[0]
        )

    texts = [json.dumps([value]) for value in values] + [r'["\u0022 \\u0022"]']
    assert list(
        map(json.loads, evaluate_column_function(spark, round_trip, texts))
    ) == [*values, r'" \u0022']
