from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daylake.llm import substrings
from daylake.llm.parcels import unpack_numbers
from daylake.llm.queries import substring_dedup
from daylake.llm.sieve import find_frequent_hashes
from daylake.llm.substrings import find_duplicate_starts, remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    as_documents,
    collect_by_id,
    make_corpus,
    generate_text,
    sample_texts,
    split,
)


def brute_force(texts, window_size):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split(text), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        result[doc_id] = (
            len(words),
            removed_positions,
            " ".join(
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ),
        )
    return result


def collect_matches(result_df):
    rows = collect_by_id(result_df)
    assert all(
        removed_count == sum(stop - start for start, stop in spans)
        for _, removed_count, spans, _ in rows.values()
    )
    return {
        doc_id: (
            word_count,
            {position for span in spans for position in range(*span)},
            text,
        )
        for doc_id, (word_count, _, spans, text) in rows.items()
    }


def test_keeps_first_occurrence(spark):
    result_df = remove_duplicate_substrings(
        make_corpus(spark, {1: "a b c\nd", 2: "x a b c y b c d", 3: "A b c"}), window=3
    )
    assert collect_by_id(result_df) == {
        1: (4, 0, [], "a b c d"),
        2: (8, 6, [(1, 4), (5, 8)], "x y"),
        3: (3, 0, [], "A b c"),
    }


def test_sample_matches_brute_force(spark, sample_dir):
    expected = {
        doc_id: (word_count, len(removed_positions), sha256(text.encode()).hexdigest())
        for doc_id, (word_count, removed_positions, text) in brute_force(
            sample_texts(sample_dir), 20
        ).items()
    }
    assert collect_by_id(substring_dedup(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "wordless", "empty"]
)
def test_edge_cases_match_brute_force(spark, rows):
    assert collect_matches(
        remove_duplicate_substrings(make_corpus(spark, rows))
    ) == brute_force(as_documents(rows), 20)


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (7, 3), (20, 2)])
def test_matches_brute_force_with_small_buckets_and_frequent_phrases(
    spark, window, vocabulary
):
    texts = {
        n: f"{generate_text(n, n % 90, vocabulary)} {generate_text(0, 30) * (n % 3 == 0)} {generate_text(-n, 9)}"
        for n in range(300)
    }
    assert collect_matches(
        remove_duplicate_substrings(
            make_corpus(spark, texts, 7), window, bucket_bytes=200
        )
    ) == brute_force(texts, window)


def test_passage_in_every_document_does_not_skew_buckets(spark):
    texts = {
        n: f"{generate_text(n, 25)} {generate_text(0, 12)} {generate_text(-n, 25)}"
        for n in range(1, 2000)
    }
    frequent_hashes = find_frequent_hashes(
        make_corpus(spark, texts),
        lambda texts: substrings._hash_phrases(texts, 3),
        100,
        64,
    ).value
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    packed_positions = substrings._partition_super_kmers(
        batch, 20, 3, frequent_hashes, 64
    )[2]
    bucket_sizes = [
        unpack_numbers(packed_positions.slice(i, 1), 3)[2].sum()
        for i in range(len(packed_positions))
    ]
    assert max(bucket_sizes) < 1.5 * np.mean(bucket_sizes)


@given(st.lists(st.integers(0, 2), min_size=4, max_size=80))
def test_hash_collisions_do_not_cause_false_duplicates(word_ids):
    windows = [word_ids[start : start + 4] for start in range(len(word_ids) - 3)]
    expected = [
        start for start, window in enumerate(windows) if window in windows[:start]
    ]
    assert (
        find_duplicate_starts(
            np.array(word_ids), np.arange(len(windows)), 4, hash_bits=1
        ).tolist()
        == expected
    )
