"""Edge-case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit

from tests.support import millis_at
from tillflow.functions import labels, money, payloads, text, times
from tillflow.functions.columns import conform_to_schema
from tillflow.schemas import LONG, STRING, build_struct


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each key of `cases` to its value."""

    def assert_expression(expression, data_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert dict(input_df.select("value", expression("value")).collect()) == cases

    return assert_expression


def test_event_date_and_hour_use_utc(check):
    timestamps = [millis_at() - 1, millis_at(), -1]
    dates = [date(2025, 2, 28), date(2025, 3, 1), date(1969, 12, 31)]
    check(
        times.event_date,
        "long",
        {**dict(zip(timestamps, dates)), None: None, 2**62: None},
    )
    check(times.event_hour, "long", dict(zip(timestamps, ["23", "00", "23"])))


def test_wall_clock_follows_daylight_saving(check):
    def new_york_hour(column):
        return times.event_hour(times.wall_clock_millis(column, "America/New_York"))

    check(
        new_york_hour,
        "long",
        {millis_at(days=8, hours=6): "01", millis_at(days=8, hours=7): "03"},
    )


def test_timestamp_parsing_rejects_invalid_values_and_formats(check):
    invalid_cases = dict.fromkeys(
        [
            "2025-02-29 00:00:00",
            "2025-04-31 00:00:00",
            "2025-03-01 24:00:00",
            "2025-03-01 00:00:60",
            "2025-3-1 00:00:00",
            "2025-03-01T00:00:00",
            "2025-03-01 00:00:00\n",
            "2025-03-01",
            "0000-00-00 00:00:00",
            None,
        ]
    )
    check(
        times.text_millis,
        "string",
        {"2025-03-01 00:00:01": millis_at(seconds=1), **invalid_cases},
    )
    check(
        times.text_date,
        "string",
        {"2024-02-29 23:59:59": date(2024, 2, 29), **invalid_cases},
    )


def test_every_day_of_a_leap_year_is_a_valid_birthday(spark):
    days_df = spark.range(366).select(
        date_add(lit(date(2024, 1, 1)), col("id").cast("int"))
    )
    days_df = days_df.toDF("day")
    assert (
        days_df.filter(
            times.parse_birth_date(days_df.day.cast("string")) == days_df.day
        ).count()
        == 366
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(check):
    expected_ages = {
        date(2000, 2, 28): None,
        date(2000, 2, 29): 0,
        date(2021, 2, 28): 20,
        date(2021, 3, 1): 21,
        date(2024, 2, 29): 24,
    }
    check(
        lambda column: times.age_on(lit(date(2000, 2, 29)), column),
        "date",
        expected_ages,
    )


def test_age_gender_and_funnel_labels(check):
    young, middle, old = labels.AGE_BANDS
    check(
        labels.age_band, "int", {19: young, 20: middle, 29: middle, 30: old, None: None}
    )
    check(
        labels.gender_label,
        "string",
        {"F": "女", "M": "男", "f": "男", "": "男", None: None},
    )
    check(
        labels.funnel_stage,
        "string",
        {"home": 1, "payment": 5, "Home": None, None: None},
    )


def test_cents_rounds_half_away_from_zero(check):
    check(
        money.cents, "double", {0.005: 1, -0.005: -1, 1.005: 101, 19.99: 1999, None: 0}
    )


def test_money_total_has_no_floating_point_error(spark):
    amounts_df = spark.range(1000).select(lit(0.1).alias("amount"))
    assert amounts_df.agg(money.total("amount")).first()[0] == 100.0


def test_tokenization(check):
    cases = {
        "K9 Pro+手机": ["k9", "pro", "手", "机"],
        "Crème_6.5寸🎁": ["crème", "6", "5", "寸"],
        "Ｐｒｏ": ["ｐｒｏ"],
        " -- ": [],
        None: None,
    }
    check(text.tokens, "string", cases)


def test_search_requires_all_tokens_in_any_order(check):
    cases = {
        "机 PRO 手": True,
        "Pro智能手机": True,
        "ProMax手机": False,
        "Pro 手": False,
    }
    check(lambda column: text.matches(column, "Pro 手机"), "string", cases)
    check(
        lambda column: text.matches(column, " !"), "string", dict.fromkeys(cases, False)
    )


def test_parses_numeric_payload_fields(check):
    invalid_values = ["", "n/a", " 1", "1f", "NaN", None]
    integer_cases = {
        "12": 12,
        "-07": -7,
        "1.5": None,
        "9" * 20: None,
        **dict.fromkeys(invalid_values),
    }
    check(payloads.integer, "string", integer_cases)
    amount_cases = {
        "12": 12.0,
        "-1.5": -1.5,
        "1.2E7": 1.2e7,
        **dict.fromkeys(invalid_values, 0.0),
    }
    check(payloads.amount, "string", amount_cases)


def test_conform_to_schema_casts_adds_and_drops_columns(spark):
    df = spark.sql("SELECT 'x' AS extra, '7' AS id")
    assert conform_to_schema(
        df, build_struct(id=LONG, name=STRING)
    ).first().asDict() == {"id": 7, "name": None}
