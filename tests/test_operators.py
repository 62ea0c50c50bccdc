"""Compare each operator with a brute-force reference implementation on skewed input."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    floor,
    lag,
    row_number,
    spark_partition_id,
)

from daylake.operators import graph, ranking
from daylake.operators.daily import limit_per_day
from daylake.operators.in_place import MAX_OPEN_FILES, prepare_shuffle_free_write
from daylake.operators.inline import inline_table
from daylake.operators.latest import keep_max_per_key
from daylake.operators.lookup import skew_safe_join
from daylake.operators.sequence import with_lag, anti_join_within_tolerance
from daylake.operators.substring import join_on_substring
from daylake.operators.union import union_all
from tests.support import (
    to_multiset,
    events_feed,
    largest_shuffle,
    get_physical_plan,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 50% of rows share one key and 10% have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id % 7 END AS key"
    )
    return spark.range(0, 12_000, 1, 6).selectExpr(
        "id", key_expr, "xxhash64(id) AS value"
    )


def days_in_one_task(spark, num_days):
    return spark.range(0, 1000, 1, 1).selectExpr(
        "id", f"int(id % {num_days}) AS tbl_dt"
    )


@pytest.mark.parametrize(
    ("days", "scans"), [(MAX_OPEN_FILES, 1), (MAX_OPEN_FILES + 1, 2)]
)
def test_shuffle_free_write_stays_within_concurrent_writer_limit(spark, days, scans):
    df = days_in_one_task(spark, days)
    prepared_df = prepare_shuffle_free_write(df, range(days))
    days_per_task_df = prepared_df.groupBy(spark_partition_id()).agg(
        count_distinct("tbl_dt").alias("days")
    )
    max_concurrent_writers = int(
        prepared_df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    )
    assert (
        max(row.days for row in days_per_task_df.collect())
        == MAX_OPEN_FILES
        < max_concurrent_writers
    )
    assert get_physical_plan(prepared_df).count(
        "Range"
    ) == scans and "Exchange" not in get_physical_plan(prepared_df)
    assert to_multiset(prepared_df) == to_multiset(df)


def test_shuffle_free_write_is_skipped_when_it_requires_too_many_scans(spark):
    assert prepare_shuffle_free_write(days_in_one_task(spark, 30), range(30)) is None


def test_union_matches_columns_by_name(spark):
    first_df = inline_table(spark, [(1, 2)], "a int, b int")
    second_df = inline_table(spark, [(4, 3)], "b int, a int")
    assert to_multiset(union_all([first_df, second_df])) == to_multiset(
        [(1, 2), (3, 4)]
    )
    assert to_multiset(
        union_all([first_df, second_df.drop("b")], fill_missing=True)
    ) == to_multiset([(1, 2), (3, None)])
    with pytest.raises(AnalysisException):
        union_all([first_df, second_df.drop("b")])
    with pytest.raises(ValueError, match="no tables"):
        union_all([])


def test_keep_max_per_key_returns_entire_row_with_highest_version(spark):
    rows = [
        (1, None, "z"),
        (1, 2, None),
        (1, 1, "y"),
        (2, 5, "a"),
        (2, 5, "b"),
        (None, 1, "n"),
    ]
    latest_df = keep_max_per_key(
        inline_table(spark, rows, "key int, version int, note string"),
        ["key"],
        ["version"],
    )
    assert to_multiset(latest_df) == to_multiset(
        [(1, 2, None), (2, 5, "b"), (None, 1, "n")]
    )


def test_with_row_number_matches_window_function(skewed):
    expected_df = skewed.withColumn(
        "position", row_number().over(Window.partitionBy("key").orderBy(desc("value")))
    )
    assert to_multiset(
        ranking.with_row_number(skewed, ["key"], [desc("value")])
    ) == to_multiset(expected_df)


@pytest.mark.parametrize(
    ("offset", "limit"),
    [(0, 3), (100, 100), (10_500, 20), (11_995, 100), (20_000, 5), (7, 0)],
)
def test_paginate_matches_sorted_slice_for_small_and_large_offsets(
    skewed, offset, limit
):
    ranked_rows = [
        (*row, position)
        for position, row in enumerate(
            sorted(skewed.collect(), key=lambda row: row.value), 1
        )
    ]
    assert to_multiset(
        ranking.paginate(skewed, [col("value")], offset, limit)
    ) == to_multiset(ranked_rows[offset : offset + limit])


@pytest.mark.parametrize("limit", [0, 5, 1500])
def test_limit_per_day_returns_deterministic_subset(skewed, limit):
    df = skewed.selectExpr("coalesce(key, -1) AS tbl_dt", "id % 900 AS repeated")
    feed = events_feed(display=("repeated",), limit=limit)
    limited_rows = to_multiset(limit_per_day(df, feed))
    input_rows = to_multiset(df)
    counts_by_day = Counter(day for day, _ in input_rows.elements())
    assert Counter(day for day, _ in limited_rows.elements()) == {
        day: min(count, limit or count) for day, count in counts_by_day.items()
    }
    assert limited_rows <= input_rows
    assert limited_rows == to_multiset(limit_per_day(df.repartition(3), feed))


def test_with_lag_matches_window_function_across_block_boundaries(skewed):
    expected_df = skewed.withColumn(
        "previous", lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    for block_size in (1, 9, 500):
        block_id = floor(col("id") / block_size)
        assert to_multiset(
            with_lag(skewed, "key", ["id"], block_id, "value", "previous")
        ) == to_multiset(expected_df)


@pytest.mark.parametrize("seconds", [0, 1, 60])
def test_anti_join_tolerance_bounds_are_inclusive(spark, seconds):
    rng = random.Random(seconds)

    def generate_events(count):
        offsets = (
            timedelta(seconds=rng.randint(-40, 40) * max(seconds, 1))
            for _ in range(count)
        )
        timestamps = (
            datetime(1970, 1, 1) + offset + timedelta(microseconds=rng.randint(-1, 1))
            for offset in offsets
        )
        return [(rng.choice("aab"), ts) for ts in timestamps]

    left_rows = generate_events(400)
    right_rows = generate_events(40)
    tolerance = timedelta(seconds=seconds)
    expected = [
        (key, ts)
        for key, ts in left_rows
        if not any(
            key == right_key and abs(ts - right_ts) <= tolerance
            for right_key, right_ts in right_rows
        )
    ]
    dfs = [
        inline_table(spark, rows, "key string, at timestamp_ntz")
        for rows in (left_rows, [*right_rows, ("a", None)])
    ]
    assert 0 < len(expected) < len(left_rows)
    assert to_multiset(
        anti_join_within_tolerance(*dfs, ["key"], "at", seconds)
    ) == to_multiset(expected)


def test_substring_join_shuffles_only_candidate_matches(spark):
    texts_df = spark.range(500).selectExpr(
        "id", "concat('[refs.core.other, refs.core.feed_', id, '_x]') AS text"
    )
    phrases_df = spark.range(500).selectExpr(
        "concat('refs.core.feed_', id, '_') AS phrase"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), largest_shuffle(spark) as max_shuffle_rows:
        assert (
            len(join_on_substring(texts_df, "text", phrases_df, "phrase").collect())
            == 500
        )
    assert 500 <= max_shuffle_rows() < 600


def test_substring_join_matches_at_any_position(spark):
    rng = random.Random(3)
    texts = [
        "",
        None,
        *("".join(rng.choices("aab.%\n😀", k=rng.randint(1, 40))) for _ in range(60)),
    ]
    phrases = [
        "",
        "?",
        *(text[rng.randint(0, 5) :][: rng.randint(1, 14)] for text in texts[2:]),
    ]
    matches_df = join_on_substring(
        inline_table(spark, enumerate(texts), "id int, text string"),
        "text",
        inline_table(
            spark, [(phrase,) for phrase in [*phrases, None]], "phrase string"
        ),
        "phrase",
    )
    expected = {
        (text_id, phrase)
        for text_id, text in enumerate(texts)
        for phrase in phrases
        if text is not None and phrase in text
    }
    assert to_multiset(matches_df.select("id", "phrase")) == to_multiset(expected)


def test_skew_safe_join_splits_skewed_partition_without_broadcast(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, skew_join_settings):
        result_df = skew_safe_join(df, df.groupBy("key").count(), "key").agg(
            F.sum("count"), F.max("value")
        )
        assert result_df.collect()[0][0] == 100_000**2 + 100_000
    assert "skew=true" in get_physical_plan(result_df)


def random_edges(seed, num_nodes, num_random_edges):
    """Generate an edge list with a long chain of shuffled node IDs, a hub and additional random edges."""
    rng = random.Random(seed)
    node_ids = rng.sample(range(num_nodes), num_nodes)
    chain_nodes = node_ids[:40]
    other_nodes = node_ids[40:]
    hub_edges = [(node, other_nodes[0]) for node in other_nodes[1:15]]
    return [
        *zip(chain_nodes, chain_nodes[1:]),
        *hub_edges,
        *(
            (rng.choice(other_nodes), rng.choice(other_nodes))
            for _ in range(num_random_edges)
        ),
    ]


def distances(edges, start):
    distance_by_node, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            dst for src, dst in edges if src in frontier
        } - distance_by_node.keys()
        distance_by_node |= dict.fromkeys(frontier, depth)
    return distance_by_node


@pytest.mark.parametrize("seed", [1, 2])
def test_shortest_paths_match_breadth_first_search(spark, seed):
    edges = [*random_edges(seed, 100, 60), (200, 200)]
    expected = [
        (src, *dst_and_distance)
        for src in {src for src, _ in edges}
        for dst_and_distance in distances(edges, src).items()
    ]
    assert to_multiset(
        graph.shortest_paths(inline_table(spark, edges, "src int, dst int"))
    ) == to_multiset(expected)


@pytest.mark.parametrize(("seed", "max_branches"), [(1, 16), (2, 16), (2, 1)])
def test_node_heights_match_longest_paths(spark, monkeypatch, seed, max_branches):
    monkeypatch.setattr(graph, "MAX_BRANCHES", max_branches)
    edges = [*random_edges(seed, 100, 50), (100, 101), (101, 102), (102, 101)]
    nodes = range(103)
    flagged_nodes = {edges[30][1], edges[45][1]}
    reachable = {node: set(distances(edges, node)) for node in nodes}
    nodes_reaching_cycle = {
        node
        for node in nodes
        if any(descendant in reachable[descendant] for descendant in reachable[node])
    }

    def compute_height(node):
        return 1 + max(
            (compute_height(dst) for src, dst in edges if src == node), default=0
        )

    edge_rows = [(src, dst, False) for src, dst in edges] + [
        (node, None, node in flagged_nodes) for node in nodes
    ]
    height_rows = graph.compute_node_heights(
        inline_table(spark, edge_rows, "node int, next int, flagged boolean")
    ).collect()
    assert {
        row.node for row in height_rows if row.height is None
    } == nodes_reaching_cycle
    assert to_multiset(row for row in height_rows if row.height) == to_multiset(
        (node, compute_height(node), bool(flagged_nodes & {node, *reachable[node]}))
        for node in set(nodes) - nodes_reaching_cycle
    )


def test_node_heights_avoid_join_explosion_at_hub_node(spark):
    hub, nodes_per_side = -1, 100_000
    edges_df = spark.range(nodes_per_side).selectExpr(
        f"stack(3, id, NULL, {hub}L, id, {nodes_per_side} + id, {hub}L) AS (node, next)",
        "false AS flagged",
    )
    assert dict(
        graph.compute_node_heights(edges_df).groupBy("height").count().collect()
    ) == {1: nodes_per_side, 2: 1, 3: nodes_per_side}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_use_minimum_node_id_as_root(spark, seed):
    edges = random_edges(seed, 160, 50)
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    roots = {
        node: min(distances(undirected_edges, node)) for node, _ in undirected_edges
    }
    components_df = graph.connected_components(
        inline_table(spark, edges, "src bigint, dst bigint")
    )
    assert to_multiset(components_df) == to_multiset(
        (node, root) for node, root in roots.items() if node != root
    )
