import random
from datetime import timedelta
from decimal import Decimal

import pytest

from cohortkit.functions.temporal import epoch_seconds
from cohortkit.operators.activity import MAX_JOINED_ANCHORS, MEASURES, EventLog
from tests.support import parse_iso_time, create_df, to_records

BASE_TIME = parse_iso_time("2026-05-01 06:00:00")
PERIODS = {"before": range(-5, 0), "after": range(3)}
BOUNDARY_OFFSETS = [
    timedelta(days=day, seconds=second) for day in (-5, 0, 3) for second in (-1, 0, 1)
]

rng = random.Random(11)


def random_timestamp():
    return BASE_TIME + rng.choice(
        [
            *BOUNDARY_OFFSETS,
            *(timedelta(hours=rng.randint(-300, 300)) for _ in BOUNDARY_OFFSETS),
        ]
    )


EVENTS = [
    (
        rng.choice(["hot", "hot", "crowded", "a", "b", "stranger", None]),
        rng.choice([None, *(random_timestamp() for _ in range(9))]),
        rng.choice([None, str(number), str(number)]),
        rng.choice([None, Decimal(rng.randint(-9000, 9000)) / 100, Decimal(10**15)]),
    )
    for number in range(900)
]
FEW_ANCHORS = [
    ("hot", BASE_TIME),
    ("hot", random_timestamp()),
    ("a", BASE_TIME),
    ("b", None),
    ("idle", BASE_TIME),
]
MANY_ANCHORS = [
    ("crowded", random_timestamp()) for _ in range(4 * MAX_JOINED_ANCHORS)
] + [("crowded", BASE_TIME + timedelta(days=400))]


def create_event_log(spark, **options) -> EventLog:
    events_df = create_df(
        spark, "who string, time timestamp, id string, amount decimal(18,2)", EVENTS
    )
    return EventLog(events_df, "who", "time", "id", "amount", **options)


def get_events_in_window(key, anchor, days: range) -> list[tuple]:
    if anchor is None:
        return []
    return [e for e in EVENTS if e[0] == key and e[1] and (e[1] - anchor).days in days]


def compute_expected_metrics(events: list[tuple], calendar_days: bool = False) -> dict:
    if not events:
        return dict.fromkeys(MEASURES)
    _, times, ids, amounts = zip(*events, strict=True)
    amounts = [abs(amount) for amount in amounts if amount is not None]
    return {
        "events": sum(event_id is not None for event_id in ids),
        "volume": sum(amounts),
        "amounts": len(amounts),
        "occasions": len({time.date() if calendar_days else time for time in times}),
        "last_at": max(times),
    }


@pytest.mark.parametrize("calendar_days", [False, True], ids=["instants", "dates"])
@pytest.mark.parametrize("hot", [{}, {4: ["hot", "crowded"]}], ids=["plain", "salted"])
@pytest.mark.parametrize(
    "anchors", [FEW_ANCHORS, FEW_ANCHORS + MANY_ANCHORS], ids=["few", "many"]
)
def test_activity_metrics_match_brute_force(
    spark, spread_out, anchors, hot, calendar_days
):
    event_log = create_event_log(spark, hot=lambda: hot, calendar_days=calendar_days)
    rows = to_records(
        event_log.activity(
            create_df(spark, "who string, at timestamp", anchors), "at", PERIODS
        )
    )
    assert len(rows) == len(anchors) * len(PERIODS)
    for row in rows:
        expected = compute_expected_metrics(
            get_events_in_window(row["who"], row["at"], PERIODS[row["period"]]),
            calendar_days,
        )
        assert {name: row[name] for name in MEASURES} == expected


def test_events_are_tagged_with_period_and_day(spark):
    anchors = create_df(
        spark, "who string, at timestamp", [("a", BASE_TIME), ("b", None)]
    )
    rows = to_records(create_event_log(spark).around(anchors, "at", PERIODS))
    assert len(rows) == len(get_events_in_window("a", BASE_TIME, range(-5, 3)))
    assert all(row["day"] == (row["time"] - BASE_TIME).days for row in rows)
    assert all(row["day"] in PERIODS[row["period"]] for row in rows)


def test_events_count_in_every_overlapping_snapshot_window(spark):
    snapshots = [BASE_TIME, BASE_TIME + timedelta(days=2)]
    snapshot_epochs = [epoch_seconds(snapshot) for snapshot in snapshots]
    rows = to_records(
        create_event_log(spark)
        .activity_before(snapshot_epochs, "at", 5)
        .filter("who = 'a'")
    )
    actual = {row["at"]: {name: row[name] for name in MEASURES} for row in rows}
    assert actual == {
        end: compute_expected_metrics(get_events_in_window("a", end, range(-5, 0)))
        for end in snapshots
    }
