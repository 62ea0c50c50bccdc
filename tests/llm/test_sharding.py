import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest

from daylake.llm import sharding
from daylake.llm.queries import ring_shards
from daylake.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, make_corpus, sample_texts
from tests.support import to_multiset, get_physical_plan


def validate_shard_loads(rows):
    loads = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in loads for n in range(loads[shard])
    }
    return loads


def collect_shard_assignments(spark, num_keys, num_shards, **kwargs):
    return {
        row.id: row.shard
        for row in assign_shards(
            spark.range(num_keys), num_shards, "id", **kwargs
        ).collect()
    }


def test_sample_is_sharded_evenly_without_python_udfs(spark, sample_dir):
    result_df = ring_shards(spark, sample_dir)
    texts = sample_texts(sample_dir)
    assert validate_shard_loads(result_df.collect()) == dict.fromkeys(
        range(8), len(texts) // 8
    )
    assert not [
        operator
        for operator in ("Python", "Arrow", "RDD")
        if operator in get_physical_plan(result_df)
    ]
    expected = {
        n: (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for n, text in texts.items()
    }
    assert collect_by_id(result_df.drop("shard", "slot")) == expected


def test_assignments_match_sequential_clockwise_probing(spark):
    ring_positions, owners = build_hash_ring(spark, 5, 3)
    hashed_keys = spark.range(503).selectExpr("id", "xxhash64(id) AS point").collect()
    sorted_keys = sorted(
        (bisect_left(ring_positions, key_hash) % 15, -key_hash, key)
        for key, key_hash in hashed_keys
    )
    remaining_capacity = [101, 101, 101, 100, 100]
    expected = {}
    for hops in range(15):
        for arc, _, key in sorted_keys:
            if (
                key not in expected
                and remaining_capacity[shard := owners[(arc + hops) % 15]]
            ):
                expected[key] = shard
                remaining_capacity[shard] -= 1
    assert collect_shard_assignments(spark, 503, 5, virtual_nodes=3) == expected


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    baseline = collect_shard_assignments(spark, 20_000, 8)
    with_extra_shard = collect_shard_assignments(spark, 20_000, 9)
    with_extra_rows = collect_shard_assignments(spark, 20_200, 8)
    assert (
        sum(baseline[key] != with_extra_shard[key] for key in baseline)
        < 1.6 * len(baseline) / 9
    )
    assert sum(baseline[key] != with_extra_rows[key] for key in baseline) < 400


def test_keys_move_only_to_new_shard_with_enough_slack(spark):
    before = collect_shard_assignments(spark, 5000, 4, slack=0.5)
    after = collect_shard_assignments(spark, 5000, 5, slack=0.5)
    assert {after[key] for key in before if before[key] != after[key]} == {4}


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, *[(4, "hot")] * 50], EDGE_CASE_ROWS[:2], []],
    ids=["odd", "few", "empty"],
)
def test_sharding_preserves_all_rows_and_columns(spark, rows):
    docs_df = make_corpus(spark, rows)
    sharded_df = assign_shards(docs_df.selectExpr("*", "'clash' AS shard"), 3)
    loads = validate_shard_loads(sharded_df.collect())
    assert {loads[shard] for shard in range(3)} <= {len(rows) // 3, len(rows) // 3 + 1}
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(docs_df)


@pytest.mark.parametrize("hot", ["7L", "NULL"])
def test_splitting_hot_key_matches_single_task_ranking(spark, monkeypatch, hot):
    skewed_df = spark.range(0, 9001, 1, 6).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS id"
    )
    split_df = assign_shards(skewed_df, 8, "id")
    monkeypatch.setattr(sharding, "CROWDING", 9001)
    unsplit_df = assign_shards(skewed_df, 8, "id")
    assert "origin" in get_physical_plan(
        split_df
    ) and "origin" not in get_physical_plan(unsplit_df)
    assert set(validate_shard_loads(split_df.collect()).values()) == {1125, 1126}
    assert to_multiset(split_df) == to_multiset(unsplit_df)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(100), 2, "id"), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(50))
