"""Join texts to the phrases they contain without a cross join."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    collect_set,
    count,
    explode,
    flatten,
    from_json,
    left,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from daylake.operators.lookup import skew_safe_join

# The Bloom filter allocates 2^6 bits per phrase, clamped to between 2^16 and 2^23 bits (1 MB) in total.
_LEAST_BITS, _MOST_BITS, _SPARE_BITS = 16, 23, 6
_PREFIX_LENGTH = 8


def join_on_substring(
    texts_df: DataFrame, text_col: str, phrases_df: DataFrame, phrase_col: str
) -> DataFrame:
    """Return one row per distinct phrase found in `text_col`, with the other columns of `texts_df`.

    The other columns must uniquely identify the row. Matching is literal and exact. A bounded, single-hash
    Bloom filter holds the phrases and their prefixes. Within each row, substrings of every phrase length
    are extracted wherever a prefix may match, and only those that pass the filter are exploded and joined.
    """
    phrases_df = phrases_df.select(phrase_col).dropna().distinct()
    phrase_count, lengths = phrases_df.agg(
        count("*"), collect_set(F.length(phrase_col))
    ).first()
    prefix_length = lit(min([*lengths, _PREFIX_LENGTH]))
    hash_bits = min(
        max(phrase_count.bit_length() + _SPARE_BITS, _LEAST_BITS), _MOST_BITS
    )

    def word_index(value: Column) -> Column:
        return shiftrightunsigned(xxhash64(value), 70 - hash_bits).cast("int")

    def bit_mask(value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), xxhash64(value).bitwiseAND(63).cast("int")
        )

    entries_df = phrases_df.select(
        explode(array(phrase_col, left(phrase_col, prefix_length))).alias("value")
    )
    bitmap_words = dict(
        entries_df.groupBy(word_index(entries_df.value))
        .agg(bit_or(bit_mask(entries_df.value)))
        .collect()
    )
    bloom_filter = from_json(
        lit(json.dumps([bitmap_words.get(i, 0) for i in range(1 << (hash_bits - 6))])),
        "array<long>",
    )

    def might_contain(value: Column) -> Column:
        return bloom_filter[word_index(value)].bitwiseAND(bit_mask(value)) != 0

    def extract_candidates(window: Column) -> Column:
        lengths_array = lit(lengths).cast("array<int>")
        return F.filter(
            transform(lengths_array, lambda length: left(window, length)), might_contain
        )

    # The lookahead captures a window as long as the longest phrase at every position, in one pass over the text.
    windows = regexp_extract_all(
        text_col, lit(f"(?s)(?=(.{{0,{max(lengths, default=0)}}})).?"), 1
    )
    candidate_windows = F.filter(
        windows, lambda window: might_contain(left(window, prefix_length))
    )
    candidates = explode(
        array_distinct(flatten(transform(candidate_windows, extract_candidates)))
    ).alias(phrase_col)
    return skew_safe_join(
        texts_df.select(
            *(name for name in texts_df.columns if name != text_col), candidates
        ),
        phrases_df,
        phrase_col,
        "left_semi",
    )
