"""Unit tests for the column cleaning functions. All tax IDs and malformed values are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import partial

import pytest
from pyspark.sql.functions import struct

from ledgerloom.functions import dates, fiscal, labels, numbers, text
from ledgerloom.functions.identifiers import GST_PATTERN, PAN_PATTERN, format_flag
from tests.made_up import NO_BREAK_SPACE
from tests.settings import setting

RULES = {
    "trimmed": (
        text.trimmed,
        {
            " a b ": "a b",
            "  ": None,
            "\ta": "\ta",
            f"a{NO_BREAK_SPACE} ": f"a{NO_BREAK_SPACE}",
        },
    ),
    "digits": (text.digits_only, {"+91 10-00": "911000", "none": None, "९५": None}),
    "quantity": (
        numbers.loose_integer,
        {"5 units": 5, "-2.0": 20, "two": None, "9" * 19: None, "0" * 30 + "4": 4},
    ),
    "amount": (
        numbers.loose_decimal,
        {
            "INR 1,23,456.50": Decimal("123456.50"),
            "(99.5)": Decimal("99.50"),
            "12.345": Decimal("12.35"),
            "12.": Decimal(12),
            ".5": Decimal("0.5"),
            "0" * 60 + "7": Decimal(7),
            "0." + "4" * 60: Decimal("0.44"),
            "9999999999999999.99": Decimal("9999999999999999.99"),
        }
        | dict.fromkeys(
            ["9999999999999999.995", "Rs. 1,234.50", "1.2.", ".", "", "#VALUE!"]
        ),
    ),
    "percentage": (
        partial(numbers.loose_decimal, data_type=numbers.PERCENT),
        {"7.5%": Decimal("7.5"), "1000": None},
    ),
    "signed amount": (
        numbers.signed_decimal,
        {"-5": -5, "(5)": -5, "INR -5": -5, "5/-": 5, "-": None},
    ),
    "plain amount": (
        numbers.plain_decimal,
        {" -2.005 ": Decimal("-2.01"), "+.5": Decimal("0.5")}
        | dict.fromkeys(["TBD", "1,000", "18%", "", "-", "."]),
    ),
    "plain integer": (numbers.plain_integer, {" 3": 3, "few": None, "9" * 19: None}),
    "sale date": (
        dates.parse_sale_date,
        {
            "45000": date(2023, 3, 15),
            "0045000": date(2023, 3, 15),
            "0": date(1899, 12, 30),
            "2958465": date(9999, 12, 31),
            "5-aug-2024": date(2024, 8, 5),
            "29-FEB-2024": date(2024, 2, 29),
        }
        | dict.fromkeys(
            [
                "2958466",
                "9" * 30,
                " 45000",
                "45000\n",
                "45000.5",
                "2024-08-05",
                "5-Aug-24",
                "5-Okt-2024",
            ]
        )
        | dict.fromkeys(["29-Feb-2023", "00-Jan-2024", "1-Jan-0000"]),
    ),
    "onboarding date": (
        dates.parse_onboarding_date,
        dict.fromkeys(
            ["2024-06-05", "2024/06/05", "5-jun-2024", "05 JUN 2024", "June 5, 2024"],
            date(2024, 6, 5),
        )
        | {
            "05/06/2024": date(2024, 6, 5),
            "21/6/2024": date(2024, 6, 21),
            "6/21/2024": date(2024, 6, 21),
        }
        | dict.fromkeys(
            [
                "Aug 21, 2024",
                "13/13/2024",
                "2024-6-5",
                "2024/02/30",
                "45000",
                "2024-06-05 ",
            ]
        ),
    ),
    "region": (
        labels.standard_region,
        {" n ": "North", "CENTRAL": "Central", "C": None, "N,S": None, "": None},
    ),
    "branch": (
        labels.standard_branch,
        {
            "patana ": "Patna",
            "port ONDRALI": "Port ondrali",
            "élVARPET": "Élvarpet",
            "  ": "",
        },
    ),
    "category": (
        labels.standard_category,
        {"LONAS": "Loans", "mutual funds": "Mutual Funds", "Mutual  Funds": None},
    ),
    "status": (labels.standard_status, {"in process": "In Process", "Done": None}),
    "kyc status": (
        labels.standard_kyc_status,
        {"done": "Completed", " EXPIRED": "Expired", "?": None},
    ),
}


def apply_rule(spark, rule, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"cell {data_type}"
    ).coalesce(1)
    return dict(df.select("cell", rule("cell")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", RULES)
def test_rule_returns_expected_values_with_and_without_ansi_mode(spark, name, ansi):
    rule, expected = RULES[name]
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert apply_rule(spark, rule, [*expected, None]) == expected | {None: None}


@pytest.mark.parametrize(
    ("shape", "good", "bad"),
    [
        (
            PAN_PATTERN,
            "ABCDE1234F",
            ["ABCDE1234", "ABCDE1234F\n", "ABCDE 1234F", "\N{KELVIN SIGN}BCDE1234F"],
        ),
        (
            GST_PATTERN,
            "27ABCDE1234F1Z5",
            ["27ABCDE1234F1X5", "ABCDE1234F", "27ABCDE1234F1Z55"],
        ),
    ],
)
def test_tax_id_must_fully_match_pattern(spark, shape, good, bad):
    expected = {good: 1, good.lower(): 1, None: 0} | dict.fromkeys(bad, 0)
    assert apply_rule(spark, partial(format_flag, shape=shape), expected) == expected
    case_sensitive_rule = partial(format_flag, shape=shape, case_sensitive=True)
    assert apply_rule(spark, case_sensitive_rule, expected) == expected | {
        good.lower(): 0
    }


def test_slash_date_is_ambiguous_only_if_it_parses_to_two_distinct_dates(spark):
    expected = {
        "05/06/2024": True,
        "6/6/2024": False,
        "21/6/2024": False,
        "2024/05/06": False,
        None: False,
    }
    assert apply_rule(spark, dates.is_ambiguous_date, expected) == expected


def test_fiscal_year_starts_in_april_and_is_labelled_by_end_year(spark):
    expected = {
        date(2024, 3, 31): ("Mar", "Mar-24", "FY2024", "FQ4", 12),
        date(2024, 4, 1): ("Apr", "Apr-24", "FY2025", "FQ1", 1),
        date(2024, 5, 31): ("May", "May-24", "FY2025", "FQ1", 2),
        date(1924, 9, 30): ("Sep", "Sep-24", "FY1925", "FQ2", 6),
        date(9999, 12, 31): ("Dec", "Dec-99", "FY10000", "FQ3", 9),
    }
    assert (
        apply_rule(
            spark,
            lambda col: struct(*fiscal.calendar_labels(col).values()),
            expected,
            "date",
        )
        == expected
    )


def test_percentage_avoids_double_rounding(spark):
    near_half = ("4999999999999.99", "9999999999999999.99")
    pairs = [
        tuple(map(Decimal, pair))
        for pair in [("1", "2000"), ("-1", "2000"), ("1", "-3"), ("0", "5"), near_half]
    ]
    df = spark.createDataFrame(
        [*pairs, (Decimal(1), Decimal(0))], "part decimal(29,2), whole decimal(18,2)"
    )
    actual = [
        row[0]
        for row in df.select(numbers.rounded_percentage(df.part, df.whole)).collect()
    ]
    with localcontext() as context:
        context.prec = 60
        expected = [
            (100 * part / whole).quantize(Decimal("0.1"), ROUND_HALF_UP)
            for part, whole in pairs
        ]
    assert actual == [*expected, None]
