"""Edge-case tests for column expressions. The identifiers and phone numbers are synthetic."""

import csv
import random
import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from holdercheck.functions import answers, dates, identifiers, phones, ratios, text
from holdercheck.functions.delimited import count_fields, split_fields
from tests.support import evaluate

EMOJI = "\N{GRINNING FACE}"

EXAMPLES = {
    "lenient tax id": (
        identifiers.normalize_tax_id,
        {
            "123": "00000000123",
            "12345678901.0": "12345678901",
            "123.456.789-01": "00000000123",
            "abc": "00000000000",
            "\N{ARABIC-INDIC DIGIT THREE}4": "00000000004",
            "12345678000199": None,
            None: None,
        },
    ),
    "strict tax id": (
        lambda raw: identifiers.normalize_tax_id(raw, strict=True),
        {
            "123.456.789-01": "12345678901",
            " 77.0\xa0": "00000000077",
            "7.0.0": "00000000070",
            "abc": None,
            "": None,
        },
    ),
    "unit": (
        identifiers.normalize_unit,
        {
            "45-6": "0000000456",
            "77.0": "0000000077",
            "abc": None,
            ".5": None,
            "123456789012": "123456789012",
        },
    ),
    "match key": (
        lambda raw: identifiers.normalize_join_key(raw, 10),
        {
            "77.0": "0000000770",
            "123456789012": "123456789012",
            " ": "0000000000",
            "": None,
            None: None,
        },
    ),
    "padded tax id": (
        identifiers.pad_tax_id,
        {"1-2": "000000001-2", "123456789012": "123456789012"},
    ),
    "clean text": (
        lambda raw: text.clean_text(raw, 3),
        {
            "\ta\xa0": "a",
            " \n": None,
            "abcdef": "abc",
            "ab cd": "ab ",
            EMOJI * 4: EMOJI * 3,
            None: None,
        },
    ),
    "state": (
        text.normalize_state,
        {"sp": "SP", "R.S.": "RS", "São Paulo": "SO", "x": None, "": None},
    ),
    "relative filename": (
        lambda path: text.relative_filename(path, ["D:\\in (1)", "/srv/in/"]),
        {
            "D:\\in (1)\\a\\b.csv": "a/b.csv",
            "/srv/in//srv/in/x": "/srv/in/x",
            "/srv/inbox/x": "/srv/inbox/x",
        },
    ),
    "phone number": (
        lambda raw: phones.parse_phone_number(text.extract_digits(raw)),
        {
            "(11)90000-0001": 11900000001,
            "01130000001": 1130000001,
            "00000000": None,
            "1" * 7: None,
            "1" * 14: None,
        },
    ),
    "phone kind": (
        lambda raw: phones.classify_phone_type(phones.parse_phone_number(raw)),
        {
            "11900000001": "mobile",
            "1130000001": "landline",
            "1930000001": "mobile",
            "90000001": "landline",
        },
    ),
    "status of a flag": (
        answers.attempt_status,
        {
            " s\xa0": "active",
            "n": "inactive",
            "SIM": "pending",
            "": "pending",
            None: "pending",
        },
    ),
    "response of a refusal": (
        lambda error: answers.response_id(F.lit("N"), error),
        {
            "Instalação inativa; NÃO PERTENCEM AO ATUAL TITULAR": 3,
            "nao pertencem ao atual titular": 3,
            "?": 2,
            None: 2,
        },
    ),
    "response under other rules": (
        lambda error: answers.response_id(F.lit("N"), error, [("moved", 9)]),
        {"Has MOVED": 9, "nao pertencem ao atual titular": 2},
    ),
    "counter": (
        ratios.parse_counter,
        {
            "3.7": 3,
            "1e3": 1000,
            "9007199254740993": 9007199254740993,
            "many": 0,
            "NaN": 0,
            None: 0,
        },
    ),
    "archive stamp": (
        lambda timestamp: dates.archive_timestamp(timestamp.cast("timestamp_ntz")),
        {"2025-03-09 02:30:05.25": "20250309_023005"},
    ),
    "month label": (
        lambda day: dates.month_label(day.cast("date")),
        {"2025-03-09": "03/2025"},
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_expression_returns_expected_values(spark, name):
    function, expected = EXAMPLES[name]
    assert (
        dict(zip(expected, evaluate(spark, function(F.col("text")), list(expected))))
        == expected
    )


def test_whitespace_matches_unicode_white_space_property():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_field_splitting_matches_csv_module(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('""";;a é', k=rng.randrange(1, 12))) for _ in range(3000)
    ]
    expected = [next(csv.reader([line], delimiter=";")) for line in lines]
    assert evaluate(spark, split_fields(F.col("text")), lines) == expected
    assert evaluate(spark, count_fields(F.col("text")), lines) == [
        len(fields) for fields in expected
    ]


def test_split_fields_handles_very_long_quoted_field(spark):
    assert evaluate(
        spark, split_fields(F.col("text")), ['"' + 'a;""' * 100_000 + '";b']
    ) == [['a;"' * 100_000, "b"]]


@pytest.mark.parametrize(
    "amount, part, whole, expected",
    [
        (1, 1, 2, 1),
        (60, 10, 40, 15),
        (5, 1, 0, None),
        (10**13 + 1, 10**12, 2 * 10**12, 5 * 10**12 + 1),
    ],
)
def test_prorate_rounds_half_up_without_overflow(spark, amount, part, whole, expected):
    counts = (F.lit(count).cast("bigint") for count in (amount, part, whole))
    assert evaluate(spark, ratios.prorate(*counts), [""]) == [expected]


def test_percentage_rounds_half_up_and_format_percentage_rounds_half_even(spark):
    numerator = F.lit(1)
    denominator = F.col("text").cast("bigint")
    assert evaluate(
        spark, ratios.percentage(numerator, denominator), ["800", "3", "0"]
    ) == [
        Decimal("0.13"),
        Decimal("33.33"),
        None,
    ]
    assert evaluate(
        spark, ratios.format_percentage(numerator, denominator), ["2", "16", "1", "0"]
    ) == ["50.0%", "6.2%", "100.0%", "-"]
