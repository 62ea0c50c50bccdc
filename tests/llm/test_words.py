import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daylake.llm import arrays, words
from daylake.llm.documents import documents, deduplicate_by_id, exclude_ids
from daylake.llm.sieve import HashFilter
from tests.llm.support import EDGE_CASE_ROWS, as_documents, make_corpus, split
from tests.support import get_physical_plan, session_settings


def decode_words_per_text(tokenized):
    return [
        [word.decode() for word in text]
        for text in arrays.to_lists(tokenized.values, tokenized.bounds).to_pylist()
    ]


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x00 aé🙂"), min_size=2))
def test_splits_only_on_ascii_whitespace(texts):
    expected = [[f"{word} " for word in split(text)] for text in texts[1:]]
    assert (
        decode_words_per_text(words.split_with_trailing_space(pa.array(texts)[1:]))
        == expected
    )


def test_terms_strip_punctuation_and_split_numbers_from_units():
    tokenized = words.terms(pa.array(["Ran 3.5km, «très» vite—1,000€.", "", "a。b"]))
    assert decode_words_per_text(tokenized) == [
        ["Ran", "3.5", "km", "très", "vite", "1,000"],
        [],
        ["a", "b"],
    ]


def test_word_hash_depends_on_every_byte():
    distinct_words = {
        b"a" * prefix_length + b"\x00" + b"a" * suffix_length
        for prefix_length in range(50)
        for suffix_length in range(50)
    }
    hashes = words.hash_words(pa.array([*distinct_words, *distinct_words]))
    assert len(set(hashes)) == len(distinct_words)
    assert np.array_equal(*hashes.reshape(2, -1))


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_rolling_hash_and_min_match_window_contents(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = arrays.rolling_hash(arrays.mix64(np.array(values, np.int64)), width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert arrays.rolling_min(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(2000).selectExpr("id", "xxhash64(id) AS key")
    hash_filter = HashFilter.of(hashes_df.filter("id < 1000"), "key", 1000)
    match_mask = hash_filter.passes(
        np.array([row.key for row in hashes_df.collect()]).view(np.uint64)
    )
    assert match_mask[:1000].all() and match_mask[1000:].sum() < 10


def test_deduplicates_edge_case_rows_by_id(spark):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    assert sorted(documents(docs_df).collect()) == list(
        as_documents(EDGE_CASE_ROWS).items()
    )
    assert deduplicate_by_id(docs_df).columns == docs_df.columns


def test_broadcasts_ids_only_within_size_limit(spark, monkeypatch):
    docs_df = make_corpus(spark, {1: "a", 2: "b", 3: "c"})
    ids_df = spark.range(3).toDF("doc_id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(exclude_ids(docs_df, ids_df))
        monkeypatch.setattr("daylake.llm.documents.BROADCAST_KEYS", 2)
        assert "Broadcast" not in get_physical_plan(
            filtered_df := exclude_ids(docs_df, ids_df)
        )
        assert [row.doc_id for row in filtered_df.collect()] == [3]
