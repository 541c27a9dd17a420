import pytest

from cohortkit.operators import integrity, tabulation
from cohortkit.operators.asof import join_latest_event_asof
from tests.support import assert_same_rows, create_df, to_mapping, to_records


def test_flag_orphans_preserves_rows(spark):
    child = create_df(spark, "key string", [("known",), ("KNOWN",), (None,)])
    parent = create_df(spark, "key string", [("known",), ("known",), (None,)])
    flags = to_mapping(
        integrity.flag_orphans(child, parent, "key", "orphan"), "key", "orphan"
    )
    assert flags == {"known": False, "KNOWN": True, None: False}


def test_distinguishes_exact_duplicates_from_key_conflicts(spark):
    rows = [
        *[("copied", 1)] * 3,
        ("revised", 1),
        ("revised", 2),
        (None, 1),
        ("single", None),
    ]
    assert to_records(
        integrity.count_duplicate_keys(
            create_df(spark, "key string, x int", rows), "key"
        )
    ) == [
        {
            "row_count": 7,
            "duplicate_rows": 2,
            "distinct_keys": 3,
            "shared_key_rows": 5,
            "shared_key_rows_after_dedup": 2,
        }
    ]


@pytest.mark.parametrize("max_hashes", [10, 0], ids=["thinned", "shuffled"])
def test_find_new_rows_handles_hash_collisions(spark, max_hashes):
    # Spark's hash functions skip nulls, so ("a", None) and (None, "a") collide.
    schema = "x string, y string"
    existing_df = create_df(spark, schema, [("a", None), (None, None), (None, None)])
    incoming_df = create_df(spark, schema, [("a", None), (None, "a"), (None, None)])
    new_df = integrity.find_new_rows(incoming_df, existing_df, 3, max_hashes)
    assert_same_rows(new_df, create_df(spark, schema, [(None, "a")]))


def test_asof_join_matches_latest_event_at_or_before_anchor(spark):
    anchors = create_df(
        spark, "who string, anchor int", [("tied", 5), ("late", 5), ("none", 5)]
    )
    event_rows = [
        ("tied", 1),
        ("tied", 5),
        ("tied", 5),
        ("tied", 6),
        ("late", 6),
        ("none", None),
    ]
    events = create_df(spark, "who string, time int", event_rows)
    matches = join_latest_event_asof(
        anchors, events, "who", "anchor", "time", hot={4: ["tied"]}
    )
    assert to_mapping(matches, "who", "last_event_at") == {
        "tied": 5,
        "late": None,
        "none": None,
    }
    assert to_mapping(matches, "who", "has_event") == {
        "tied": True,
        "late": True,
        "none": False,
    }


@pytest.mark.parametrize("header_piece", [100, 1])
def test_crosstab_includes_zero_counts_and_totals(spark, monkeypatch, header_piece):
    monkeypatch.setattr(tabulation, "HEADER_PIECE", header_piece)
    df = create_df(
        spark, "kind string, code int", [("a", 1), ("a", 1), ("b", 2), ("c", None)]
    )
    counts = to_records(tabulation.crosstab(df, "kind", "code", "n"))
    cells = {(cell["kind"], cell["code"]): cell["n"] for cell in counts}
    table = [
        [cells.pop((kind, code)) for code in ("1", "2", "All")]
        for kind in ("a", "b", "All")
    ]
    assert table == [[2, 0, 2], [0, 1, 1], [2, 1, 3]]
    assert not cells
