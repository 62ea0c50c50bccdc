from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from daylake.days import age, month_days, parse_bound, parse_day, shift, span
from daylake.errors import SettingsError
from daylake.functions import days, measures, text
from daylake.operators.inline import inline_table


def evaluate(spark, column_fn, data_type, values):
    df = inline_table(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_day_arithmetic_crosses_month_and_year_boundaries():
    assert shift(20240301, -1) == 20240229
    assert span(20251230, 20260102) == [20251230, 20251231, 20260101, 20260102]
    assert span(20251102, 20251101) == []
    assert age(20251202, as_of=20251130) == -2
    assert len(month_days(202402)) == 29


@pytest.mark.parametrize(
    "bad",
    [
        "20251131",
        "2025-11-5",
        "2025-1105",
        "18/11/2025",
        "",
        "00000101",
        "２０２５１１０５",
    ],
)
def test_parse_day_rejects_invalid_or_malformed_dates(bad):
    with pytest.raises(SettingsError):
        parse_day(bad)


def test_parse_bound_requires_only_eight_digits():
    assert parse_day(" 2025-11-05 ") == parse_day("20251105") == 20251105
    assert parse_bound(" 2025-11-31 ") == 20251131
    with pytest.raises(SettingsError):
        parse_bound("2025-11-5")


def test_text_to_key_is_lenient_and_text_to_date_is_strict(spark):
    expected = {
        " 2025-11-05 ": (20251105, date(2025, 11, 5)),
        "20251131": (20251131, None),
        "2025-1105": (20251105, None),
        "00000101": (101, None),
        "15821010": (15821010, date(1582, 10, 10)),
        "20251105\n": (None, None),
        None: (None, None),
    }
    assert evaluate(spark, days.text_to_key, "string", expected) == {
        k: v[0] for k, v in expected.items()
    }
    assert evaluate(spark, days.text_to_date, "string", expected) == {
        k: v[1] for k, v in expected.items()
    }


def test_timestamp_truncation_ignores_session_time_zone_dst_gap(spark):
    dst_gap_ts = datetime(2025, 3, 9, 0, 30, 15)
    assert evaluate(spark, days.midnight, "timestamp_ntz", [dst_gap_ts]) == {
        dst_gap_ts: datetime(2025, 3, 9)
    }
    assert evaluate(spark, days.hour_start, "timestamp_ntz", [dst_gap_ts]) == {
        dst_gap_ts: datetime(2025, 3, 9)
    }


def test_within_days_excludes_next_midnight(spark):
    expected = {
        datetime(2026, 1, 1): True,
        datetime(2026, 1, 1, 23, 59, 59, 999999): True,
        datetime(2026, 1, 2): False,
        datetime(2025, 12, 31, 23, 59, 59, 999999): False,
    }
    assert (
        evaluate(
            spark,
            lambda ts: days.within_days(ts, 20260101, 20260101),
            "timestamp_ntz",
            expected,
        )
        == expected
    )


def test_text_fields_are_parsed_strictly(spark):
    amounts = {
        "7": Decimal("7.00"),
        "0.5": Decimal("0.50"),
        "-1": None,
        "1,500.00": None,
        "NaN": None,
        "9" * 17: None,
    }
    assert evaluate(spark, text.to_amount, "string", amounts) == amounts
    # These phone numbers are synthetic.
    phone_numbers = {
        "+9990000001": "9990000001",
        "999000001": None,
        "++9990000001": None,
    }
    assert (
        evaluate(spark, text.to_phone_number, "string", phone_numbers) == phone_numbers
    )
    timestamps = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-02-29 00:00:00": None,
        "2025-02-28": None,
    }
    assert evaluate(spark, text.to_timestamp, "string", timestamps) == timestamps


def test_filled_cells_handles_very_wide_rows(spark):
    wide_df = spark.range(1).selectExpr(
        *(f"if({index} % 3 = id, NULL, '') AS `c.{index}`" for index in range(900))
    )
    assert wide_df.select(measures.filled_cells(wide_df.columns)).first()[0] == 600
