from datetime import date, timedelta

from cohortkit.functions import temporal
from tests.support import parse_iso_time, column, create_df, to_records

# Two days before a DST transition in the session time zone.
START = parse_iso_time("2026-04-03 12:00:00")


def test_elapsed_days_rounds_down(spark):
    cases = {
        -86_401: -2,
        -86_400: -1,
        -1: -1,
        0: 0,
        86_399: 0,
        86_400: 1,
        3 * 86_400: 3,
    }
    rows = [(START, START + timedelta(seconds=offset)) for offset in cases]
    df = create_df(spark, "start timestamp, end timestamp", [*rows, (START, None)])
    result_df = df.select(temporal.elapsed_days("start", "end").alias("days"))
    assert column(result_df, "days") == [*cases.values(), None]


def test_calendar_functions_use_utc(spark):
    df = create_df(
        spark, "time timestamp", [(parse_iso_time("1969-12-31 23:59:59"),)]
    ).select(
        temporal.utc_date("time").alias("date"),
        temporal.utc_midnight(temporal.utc_date("time")).alias("midnight"),
        temporal.month_label(temporal.utc_month("time")).alias("month"),
        temporal.add_days(temporal.instant(START), 3).alias("later"),
    )
    assert to_records(df) == [
        {
            "date": date(1969, 12, 31),
            "midnight": parse_iso_time("1969-12-31"),
            "month": "1969-12",
            "later": START + timedelta(days=3),
        }
    ]


def test_epoch_seconds_respects_offset_and_defaults_to_utc():
    assert temporal.epoch_seconds(parse_iso_time("1970-01-01 01:00:00+01:00")) == 0
    assert temporal.epoch_seconds(parse_iso_time("1970-01-01 01:00:00")) == 3600
