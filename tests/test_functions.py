"""Tests for column expressions and the value types that parametrise them."""

from datetime import date
from decimal import Decimal

import pytest

from spendreach import Period, Profile, SetAside
from spendreach.functions.dates import fiscal_year, parse_dates
from spendreach.functions.keys import addressability_key, pair_key
from spendreach.functions.money import parse_amounts
from spendreach.functions.suppliers import PROFILES, SET_ASIDES
from spendreach.schema import KEY, build_schema
from spendreach.sources.tables import create_local_dataframe
from tests.support import settings

DATE_CASES = {
    "2016-02-29": date(2016, 2, 29),
    "2016/02/29": date(2016, 2, 29),
    "2015-09-30 23:59:59": date(2015, 9, 30),
    "2015/09/30T23:00:00-05:00": date(2015, 9, 30),
    "2015/01/03": date(2015, 1, 3),
    "2016-12-01": date(2016, 12, 1),
    "0001-01-01": date(1, 1, 1),
    **dict.fromkeys(["2015-02-29", "2015-13-01", "0000-00-00", "0000-01-01"]),
    **dict.fromkeys(["2015-09/30", "2015-9-3", "2015", " 2015-09-30", "09/30/2015"]),
    **dict.fromkeys(["NA", "", None]),
}

AMOUNT_CASES = {
    "12": "12.00",
    " -7.125 ": "-7.13",
    "7.124999999999999999999": "7.12",
    "+.005": "0.01",
    "5.": "5.00",
    "1.20e+04": "12000.00",
    "1E-9": "0.00",
    "0e99": "0.00",
    "1e-999999999": "0.00",
    "9999999999999999.99": "9999999999999999.99",
    **dict.fromkeys(["9999999999999999.995", "1e16", "1e999999999"]),
    **dict.fromkeys(
        ["1,200.00", "$5", "(5)", "5d", "1e", ".", "NaN", "Inf", "٥", "5\n", "", None]
    ),
}


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(df.select("value", expression("value")).collect())


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_valid_strings_and_returns_null_for_invalid(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_dates, DATE_CASES) == DATE_CASES
        expected = {
            text: amount and Decimal(amount) for text, amount in AMOUNT_CASES.items()
        }
        assert evaluate(spark, parse_amounts, AMOUNT_CASES) == expected


@pytest.mark.parametrize("period", ["FY2015", "FY2016", "2015-09-30:2016-02-29"])
def test_period_filter_on_strings_matches_parsed_dates(spark, period):
    period = Period.parse(period)
    actual = evaluate(spark, period.contains_text, DATE_CASES)
    expected = {
        text
        for text, day in DATE_CASES.items()
        if day and period.start <= day <= period.end
    }
    assert {text for text, in_period in actual.items() if in_period} == expected


def test_fiscal_year_starts_in_october(spark):
    years = {
        date(2015, 9, 30): 2015,
        date(2015, 10, 1): 2016,
        date(2099, 12, 31): 2100,
        None: None,
    }
    assert evaluate(spark, fiscal_year, years, "date") == years


def test_keys_default_missing_flags_and_require_both_codes(spark):
    cases = {
        ("0742", "1", "S", "YES", "NO"): ("0742_1", "0742_1_S_YES_NO"),
        ("0742", "1", "", None, "Y"): ("0742_1", "0742_1_O_NO_Y"),
        ("0742", "", "S", "YES", "NO"): (None, None),
        (None, "1", "S", "YES", "NO"): (None, None),
    }
    df = create_local_dataframe(spark, list(cases), build_schema(KEY))
    assert df.select(pair_key(), addressability_key()).collect() == list(cases.values())


def test_period_parses_fiscal_years_and_date_ranges():
    assert Period.parse("FY2015") == Period.parse("2014-10-01:2015-09-30")
    assert Period.parse("FY2012:FY2017").fiscal_years == range(2012, 2018)
    assert Period.parse("2015-09-30:2015-10-01").fiscal_years == range(2015, 2017)


def test_profiles_and_set_asides_round_trip_through_strings():
    assert (
        len({Profile.parse(str(profile)) for profile in PROFILES} & set(PROFILES)) == 8
    )
    assert (
        len(
            {SetAside.parse(str(set_aside)) for set_aside in SET_ASIDES}
            & set(SET_ASIDES)
        )
        == 16
    )
    assert Profile.parse("S") == Profile("S", "NO", "NO")


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        (Period, "FY2016:FY2015"),
        (Period, "2015"),
        (Profile, "S_MAYBE"),
        (SetAside, "sb+big"),
    ],
)
def test_parse_rejects_invalid_parameters(kind, text):
    with pytest.raises(ValueError):
        kind.parse(text)
