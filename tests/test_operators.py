"""Tests for DataFrame operators against brute-force results on small random datasets with nulls, ties and key skew."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from datetime import date, datetime

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import asc, col, desc, lit

from dockmart import ChangeWindow, DayRange
from dockmart.operators import ranking
from dockmart.operators.calendars import zero_filled_daily_totals, fill_missing_hours
from dockmart.operators.graph import connected_components, trace_roots
from dockmart.operators.joins import (
    filter_row_or_parent_changed,
    flag_matching_keys,
    lookup_join,
    semi_join,
    anti_join,
)
from dockmart.operators.merge import MergeRule, merge_upsert
from dockmart.operators.quality import (
    fanout_profile,
    key_profile,
    rejection_reason,
    violations,
)
from dockmart.operators.reshape import reconcile_totals, unpivot_slots
from dockmart.operators.running import (
    nearest_rank_percentile,
    running_totals,
    interval_boundary_counts,
)
from dockmart.storage.layout import Field, Layout
from tests.support import assert_same_rows, settings

KEYED_SCHEMA = "key string, id int, score int"


@pytest.fixture
def keyed() -> list[tuple]:
    """Return rows with unique ids. About half share one hot key, and some have a null key."""
    rng = random.Random(7)
    return [
        (rng.choice(["hot"] * 4 + ["a", "b", "", None]), row_id, rng.randrange(8))
        for row_id in range(300)
    ]


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both broadcast joins (small tables) and shuffle joins (large tables)."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": (
                "10m" if request.param == "broadcast" else "-1"
            )
        },
    ):
        yield


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_defaults_to_left_join(
    spark: SparkSession, keyed: list[tuple], nulls_match: bool
) -> None:
    labels = {"hot": "H", "": "empty", None: "none", "unused": "U"}
    lookup_df = spark.createDataFrame(labels.items(), "key string, label string")
    result_df = lookup_join(
        spark.createDataFrame(keyed, KEYED_SCHEMA),
        lookup_df,
        ["key"],
        nulls_match=nulls_match,
    )
    expected = [
        (*row, labels.get(row[0]) if nulls_match or row[0] is not None else None)
        for row in keyed
    ]
    assert_same_rows(result_df.collect(), expected)


def test_lookup_join_distinguishes_null_positions_in_composite_keys(
    spark: SparkSession,
) -> None:
    df = spark.createDataFrame([("x", None)], "a string, b string")
    lookup_df = spark.createDataFrame([(None, "x")], "a string, b string")
    assert lookup_join(df, lookup_df, ["a", "b"], "inner", nulls_match=True).isEmpty()


def test_lookup_join_rejects_mismatched_key_types(spark: SparkSession) -> None:
    with pytest.raises(TypeError, match="key id is bigint here and int there"):
        lookup_join(spark.range(1), spark.createDataFrame([(0,)], "id int"), ["id"])


def test_duplicate_and_null_keys_do_not_cause_join_fanout(
    spark: SparkSession, keyed: list[tuple]
) -> None:
    df = spark.createDataFrame(keyed, KEYED_SCHEMA)
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert_same_rows(
        semi_join(df, keys_df, ["key"]).collect(),
        [row for row in keyed if row[0] == "a"],
    )
    assert_same_rows(
        anti_join(df, keys_df, ["key"]).collect(),
        [row for row in keyed if row[0] != "a"],
    )
    assert_same_rows(
        flag_matching_keys(df, keys_df, ["key"], "listed").collect(),
        [(*row, row[0] == "a") for row in keyed],
    )


def test_change_filter_keeps_row_when_row_or_parent_changed(
    spark: SparkSession,
) -> None:
    old_ts = datetime(2025, 7, 1)
    new_ts = datetime(2025, 8, 2)
    df = spark.createDataFrame(
        [(1, old_ts), (2, old_ts), (2, new_ts), (3, None)],
        "parent int, change_ts timestamp_ntz",
    )
    parents_df = spark.createDataFrame([(1, new_ts), (2, old_ts)], df.schema)
    result_df = filter_row_or_parent_changed(
        df,
        parents_df,
        ["parent"],
        ChangeWindow(datetime(2025, 8, 1), datetime(2025, 9, 1)),
    )
    assert_same_rows(result_df.collect(), [(1, old_ts), (2, new_ts)])


def test_first_and_max_rows_per_key(spark: SparkSession, keyed: list[tuple]) -> None:
    df = spark.createDataFrame(keyed, KEYED_SCHEMA)
    top_by_key = {
        row[0]: row for row in sorted(keyed, key=lambda row: (row[2], row[1]))
    }
    assert_same_rows(
        ranking.first_per_key(df, ["key"], [desc("score"), desc("id")]).collect(),
        top_by_key.values(),
    )
    max_score_rows = [row for row in keyed if row[2] == top_by_key[row[0]][2]]
    assert_same_rows(
        ranking.max_rows_per_key(df, ["key"], ["score"]).collect(), max_score_rows
    )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("keep", [[], ["note"]])
@pytest.mark.parametrize("newer_by", [[], ["age"]])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_merge_equals_row_by_row_upserts(
    spark: SparkSession, keep: list[str], newer_by: list[str], nulls_match: bool
) -> None:
    rng = random.Random(3)
    existing, changes = (
        [
            (key, rng.choice([None, 1, 2]), rng.choice([None, side]))
            for key in (None, *keys)
        ]
        for side, keys in (("stored", range(40)), ("changed", range(10, 50)))
    )
    expected = list(existing)
    for key, age, note in changes:
        match = next(
            (
                row
                for row in existing
                if row[0] == key and (nulls_match or key is not None)
            ),
            None,
        )
        if match is None:
            expected.append((key, age, note))
        elif not newer_by or (age or 0) > (match[1] or 0):
            expected[existing.index(match)] = (key, age, match[2] if keep else note)

    target_df, source_df = (
        spark.createDataFrame(rows, "key int, age int, note string")
        for rows in (existing, changes)
    )
    assert_same_rows(
        merge_upsert(
            target_df, source_df, MergeRule(["key"], keep, newer_by, nulls_match)
        ).collect(),
        expected,
    )


def test_running_totals_accumulate_across_range_partitions(
    spark: SparkSession, keyed: list[tuple]
) -> None:
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = running_totals(
            spark.createDataFrame(keyed, KEYED_SCHEMA),
            ["key"],
            [desc("id")],
            {"sum": col("score")},
        )
    expected = [
        (
            row_id,
            sum(row[2] for row in keyed if row[0] == key and row[1] >= row_id),
            sum(row[2] for row in keyed if row[0] == key),
        )
        for key, row_id, _ in keyed
    ]
    assert_same_rows(
        totals_df.select("id", "running_sum", "overall_sum").collect(), expected
    )
    assert totals_df.filter("key = 'hot'").select("_range").distinct().count() > 1


def test_nearest_rank_percentiles_are_exact(spark: SparkSession) -> None:
    values = sorted(random.Random(5).choices(range(40), k=101))
    histogram_df = spark.createDataFrame(Counter(values).items(), "value int, n int")
    totals_df = running_totals(
        histogram_df.withColumn("key", lit(0)), ["key"], [asc("value")], {"n": col("n")}
    )
    percentiles = totals_df.agg(
        *(
            nearest_rank_percentile("value", "n", percent)
            for percent in (1, 50, 90, 100)
        )
    ).first()
    assert list(percentiles) == [values[1], values[50], values[90], values[100]]


def test_boundary_counts_skip_empty_and_open_ended_intervals(
    spark: SparkSession,
) -> None:
    intervals_df = spark.createDataFrame(
        [(1, 3), (3, 4), (1, 4), (2, 2), (5, 1), (1, None)], "opens int, closes int"
    )
    assert_same_rows(
        interval_boundary_counts(intervals_df, "opens", "closes").collect(),
        [(1, 2, 0), (3, 1, 1), (4, 0, 2)],
    )


def test_trace_roots_handles_long_chains_cycles_and_orphans(
    spark: SparkSession,
) -> None:
    rng = random.Random(11)
    parents = {0: None} | {node: node - 1 for node in range(1, 70)}
    parents |= {100: 999} | {node: node - 1 for node in range(101, 120)}
    parents |= {200: 201, 201: 202, 202: 203, 203: 200, 204: 204}
    for node in range(300, 400):
        parents[node] = rng.choice(list(parents))

    def trace_expected_root(start: int) -> tuple:
        path = [start]
        while (
            path[-1] in parents
            and parents[path[-1]] is not None
            and len(path) <= len(parents)
        ):
            path.append(parents[path[-1]])
        if path[-1] not in parents:
            return start, "BROKEN", None, None
        return (
            (start, "ROOTED", path[-1], len(path) - 1)
            if parents[path[-1]] is None
            else (start, "LOOP", None, None)
        )

    result_df = trace_roots(
        spark.createDataFrame(parents.items(), "node int, parent int")
    )
    assert_same_rows(result_df.collect(), map(trace_expected_root, parents))


def test_connected_components_of_path_star_and_random_graphs(
    spark: SparkSession,
) -> None:
    rng = random.Random(13)
    path = rng.sample(range(80), 80)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 160)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    component_ids = {node: node for edge in edges for node in edge}
    for _ in component_ids:
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )

    result_df = connected_components(
        spark.createDataFrame(edges * 2, "node int, other int")
    )
    assert_same_rows(
        result_df.collect(),
        [(node, root) for node, root in component_ids.items() if node != root],
    )


def test_daily_totals_zero_fill_missing_days_and_drop_out_of_range_days(
    spark: SparkSession,
) -> None:
    start_day, gap_day, end_day = (date(2025, 8, day) for day in (1, 2, 3))
    picked_df = spark.createDataFrame(
        [(start_day, 2), (start_day, 3), (date(2025, 8, 4), 9), (None, 9)],
        "day date, picked int",
    )
    packed_df = spark.createDataFrame([(end_day, 4)], "day date, packed int")
    result_df = zero_filled_daily_totals(
        spark, DayRange(start_day, end_day), [picked_df, packed_df]
    )
    assert_same_rows(
        result_df.collect(), [(start_day, 5, 0), (gap_day, 0, 0), (end_day, 0, 4)]
    )


def test_fills_missing_hours_across_dst_transition(spark: SparkSession) -> None:
    hours = [datetime(2025, 3, 30, hour) for hour in range(1, 5)]
    sparse_df = spark.createDataFrame(
        [(hours[0], 7), (hours[3], 2)], "hour timestamp_ntz, trucks int"
    )
    assert_same_rows(
        fill_missing_hours(sparse_df, "hour").collect(), zip(hours, [7, 0, 0, 2])
    )


def test_unpivot_preserves_slot_positions(spark: SparkSession) -> None:
    df = spark.createDataFrame(
        [(1, "x", None, ""), (2, None, None, None)],
        "id int, a string, b string, c string",
    )
    assert_same_rows(
        unpivot_slots(df, ["a", "b", "c"], "slot", "text").collect(),
        [(1, 1, "x"), (1, 3, "")],
    )


def test_reconciliation_distinguishes_missing_rows_from_null_measures(
    spark: SparkSession,
) -> None:
    old_df = spark.createDataFrame(
        [("same", 1), ("same", 1), (None, 1), ("old", None)], "key string, before int"
    )
    new_df = spark.createDataFrame(
        [("same", 2), (None, None), ("new", 0)], "key string, after int"
    )
    result_df = reconcile_totals(
        old_df, new_df, ["key"], left_only="GONE", right_only="NEW", unequal="CHANGED"
    )
    assert_same_rows(
        result_df.collect(),
        [(None, "CHANGED", 1, 0), ("old", "GONE", 0, None), ("new", "NEW", None, 0)],
    )


def test_key_and_fanout_profiles(spark: SparkSession) -> None:
    left_df = spark.createDataFrame(
        [(key,) for key in ("a", "a", "a", "b", "c", None, None)], "key string"
    )
    right_df = spark.createDataFrame(
        [(key,) for key in ("a", "a", "b", None, *"zzzz")], "key string"
    )
    assert key_profile(left_df, ["key"]).first().asDict() == {
        "fact_rows": 7,
        "null_key_rows": 2,
        "distinct_keys": 3,
        "repeated_keys": 1,
        "surplus_rows": 2,
        "largest_group": 3,
    }
    assert fanout_profile(left_df, right_df, ["key"]).first().asDict() == {
        "left_rows": 7,
        "unmatched_rows": 3,
        "multiplied_rows": 3,
        "extra_rows": 3,
        "max_matches": 2,
    }


def test_width_limits_count_code_points_and_digits(spark: SparkSession) -> None:
    layout = Layout(
        (Field("code", width=2, required=True), Field("priority", "int", width=1))
    )
    df = spark.createDataFrame([("📦📦", -9), ("ab ", None), (None, -10)], layout.ddl)
    reasons, row_violations = zip(
        *df.select(rejection_reason(layout), violations(layout)).collect()
    )
    assert reasons == ("", "code: LENGTH", "code: NULL, priority: DIGITS")
    assert row_violations == (
        [],
        [("code", "LENGTH", "ab ", 2, 3)],
        [("code", "NULL", None, None, None), ("priority", "DIGITS", "-10", None, None)],
    )
