from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daylake.llm.exact import group_exact_duplicates
from daylake.llm.queries import exact_dedup
from daylake.llm.quotient_filter import QuotientFilter
from tests.llm.support import (
    EDGE_CASE_ROWS,
    as_documents,
    collect_by_id,
    make_corpus,
    ascii_lower,
    generate_text,
)
from tests.support import assert_agrees_with_sql

FINGERPRINTS = (
    st.integers(0, 2**32 - 1) | st.integers(0, 9) | st.integers(2**32 - 9, 2**32 - 1)
)


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[ascii_lower(text)].append(doc_id)
    return {
        member_id: (
            max(ids),
            len(ids),
            member_id == max(ids),
            sha256(text.encode()).digest(),
        )
        for text, ids in groups.items()
        for member_id in ids
    }


@given(st.lists(st.lists(FINGERPRINTS), min_size=1))
def test_merging_filters_sums_fingerprint_counts(partitions):
    filters = [
        QuotientFilter.from_bytes(
            QuotientFilter.of(np.array(partition, np.int64)).to_bytes()
        )
        for partition in partitions
    ]
    entries = zip(*QuotientFilter.merged(filters).entries(), strict=True)
    assert list(entries) == sorted(
        Counter(value for partition in partitions for value in partition).items()
    )


def test_large_filter_stores_only_remainders_and_preserves_high_counts():
    fingerprints = np.append(np.arange(1, 100_000) * 40_000, [0] * 70_000)
    restored = QuotientFilter.from_bytes(QuotientFilter.of(fingerprints).to_bytes())
    assert restored.remainders.itemsize == 2
    assert np.array_equal(
        restored.entries(), np.unique(fingerprints, return_counts=True)
    )


def test_sample_matches_sql(spark, sample_dir):
    assert_agrees_with_sql(spark, exact_dedup, sample_dir)


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (20, "Ä"), (21, "ä"), (22, "one ")], []],
    ids=["odd", "empty"],
)
def test_edge_cases_match_brute_force(spark, rows):
    assert collect_by_id(
        group_exact_duplicates(make_corpus(spark, rows))
    ) == brute_force(as_documents(rows))


def test_byte_comparison_resolves_fingerprint_collisions_and_salted_group(spark):
    texts = {n: generate_text(n % 700 if n % 3 else 0, 5) for n in range(2000)}
    assert collect_by_id(
        group_exact_duplicates(make_corpus(spark, texts), fingerprint_bits=0)
    ) == brute_force(texts)
