import random
from itertools import combinations

import pytest

from daylake.errors import SettingsError
from daylake.llm import jaccard
from daylake.llm.components import find_connected_components
from daylake.llm.jaccard import (
    find_min_cost_boundary,
    group_near_duplicates,
    find_similar_pairs,
)
from daylake.llm.queries import jaccard_components
from daylake.operators.inline import inline_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    as_documents,
    collect_by_id,
    make_corpus,
    ascii_lower,
    generate_text,
    sample_texts,
    split,
)


def shingle_sets(texts, width):
    shingles_by_id = {}
    for doc_id, text in texts.items():
        words = split(ascii_lower(text))
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingles_by_id[doc_id] = {
            " ".join(words[start : start + width]) for start in starts
        }
    return shingles_by_id


def brute_force(texts, width, threshold_percent):
    shingles_by_id = shingle_sets(texts, width)
    groups = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for left_id, right_id in combinations(
        sorted(shingles_by_id, key=lambda doc_id: len(shingles_by_id[doc_id])), 2
    ):
        smaller = shingles_by_id[left_id]
        larger = shingles_by_id[right_id]
        if smaller and 100 * len(smaller) >= threshold_percent * len(larger):
            overlap = len(smaller & larger)
            if 100 * overlap >= threshold_percent * (
                len(smaller) + len(larger) - overlap
            ):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles_by_id[doc_id]), min(groups[doc_id]))
        for doc_id in shingles_by_id
    }


def generate_near_duplicates(seed):
    """Generate synthetic document clusters with pairwise similarities just above and below the threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(25):
        members = [
            generate_text(cluster_id, rng.choice([2, 5, 8, 14, 30, 90]), 40).split()
        ]
        for _ in range(60 if cluster_id < 3 else 8):
            words = rng.choice(members)[:]
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = generate_text(
                rng.random(), rng.randrange(3), 40
            ).split()
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_sample_matches_brute_force(spark, sample_dir):
    assert collect_by_id(jaccard_components(spark, sample_dir)) == brute_force(
        sample_texts(sample_dir), 4, 85
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force(spark, rows):
    assert collect_by_id(
        group_near_duplicates(make_corpus(spark, rows))
    ) == brute_force(as_documents(rows), 5, 80)


@pytest.mark.parametrize(
    "width, percent, boundary", [(1, 80, 0), (1, 75, 1000), (2, 85, 29), (3, 60, None)]
)
def test_groups_match_brute_force_for_any_boundary(
    spark, monkeypatch, width, percent, boundary
):
    monkeypatch.setattr("daylake.llm.shingles.COMMON_HOLDERS", 50)
    texts = generate_near_duplicates(percent)
    result_df = group_near_duplicates(
        make_corpus(spark, texts), width, percent / 100, boundary
    )
    assert collect_by_id(result_df) == brute_force(texts, width, percent)


@pytest.mark.parametrize(
    "rows, boundary",
    [
        (list(generate_near_duplicates(1).items()), 20),
        (EDGE_CASE_ROWS, None),
        ([], None),
    ],
    ids=["drifting", "odd", "empty"],
)
def test_pairs_and_link_counts_match_brute_force(spark, rows, boundary):
    shingles_by_id = shingle_sets(as_documents(rows), 2)
    overlaps = (
        (left_id, right_id, len(shingles_by_id[left_id] & shingles_by_id[right_id]))
        for left_id, right_id in combinations(sorted(shingles_by_id), 2)
    )
    scored_pairs = (
        (
            *pair,
            overlap,
            overlap / len(shingles_by_id[pair[0]] | shingles_by_id[pair[1]]),
        )
        for *pair, overlap in overlaps
        if overlap
    )
    edges = [edge for edge in scored_pairs if edge[3] >= 0.75]
    canonical_ids = {
        n: (
            min(
                other_id
                for other_id in shingles_by_id
                if shingles_by_id[other_id] == shingles
            )
            if shingles
            else n
        )
        for n, shingles in shingles_by_id.items()
    }

    similarity_join = find_similar_pairs(make_corpus(spark, rows), 2, 0.75, boundary)
    assert sorted(similarity_join.pairs.collect()) == [
        edge
        for edge in edges
        if all(canonical_ids[vertex] == vertex for vertex in edge[:2])
    ]
    expected = {
        n: (len(shingles), canonical_ids[n], sum(n in edge[:2] for edge in edges))
        for n, shingles in shingles_by_id.items()
    }
    assert collect_by_id(similarity_join.link_counts()) == expected


def test_large_near_duplicate_cluster_generates_no_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_meetings = jaccard._meetings

    def record_candidate_count(*args):
        candidate_counts.append(original_meetings(*args).count())
        return original_meetings(*args)

    monkeypatch.setattr(jaccard, "_meetings", record_candidate_count)
    result_df = group_near_duplicates(
        make_corpus(spark, {n: f"{generate_text(0, 80)} end{n}" for n in range(3000)})
    )
    assert set(collect_by_id(result_df).values()) == {(77, 0)}
    assert candidate_counts == [0, 0]


def test_boundary_minimizes_total_cost():
    assert find_min_cost_boundary([(400, 9000, 500), (10, 5, 4), (40, 100, 800)]) == 41
    assert find_min_cost_boundary([(10, 5, 4)]) == find_min_cost_boundary([]) == 0


def test_chain_forms_one_component_across_partitions(spark):
    edges_df = inline_table(
        spark,
        [(n, n + 1) for n in random.Random(0).sample(range(60), 60)],
        "src long, dst long",
    )
    assert collect_by_id(
        find_connected_components(edges_df.repartition(5), links_at_once=10)
    ) == dict.fromkeys(range(1, 61), (0,))


def test_rejects_threshold_of_one_half(spark):
    with pytest.raises(SettingsError):
        group_near_duplicates(make_corpus(spark, []), threshold=0.5)
