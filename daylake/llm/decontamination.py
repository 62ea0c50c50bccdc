"""Detect benchmark contamination in a corpus, including copies with altered numbers, names or units.

Texts are normalized to templates: lowercased, stripped of punctuation, and with a typed placeholder
(slot) for each number, unit and name. Template windows are hash-joined. Slot values must then follow a
consistent substitution: if `Ann` maps to `Bob` once, it must do so throughout the passage.

Any capitalized word is treated as a name. Since capitalization may differ in a copy, windows containing
a name are also joined with that word kept as a literal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from daylake.errors import SettingsError
from daylake.llm import arrays
from daylake.llm.documents import sanitize_utf8_documents
from daylake.llm.sieve import HashFilter
from daylake.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    Checkpointer,
    map_batches,
    rebatch_by_bytes,
)
from daylake.llm.words import Words, terms, in_ascii_range, hash_words
from daylake.operators.lookup import skew_safe_join

# English number words, and the units that are replaced when they follow a number.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers inch inches ft foot feet yard yards mi mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons mph kph degree degrees percent
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen usd eur gbp
""".split()

# The slot type is stored in the two low bits of the slot value.
_NUMBER, _UNIT, _NAME = 1, 2, 3
_WINDOWS_SCHEMA = (
    "doc_id long, terms int, key long, place int, width int, slots array<long>"
)
_CONFLICTING_BINDINGS_SQL = f"""
    filter(bindings, one -> one.item_slots != one.slots AND exists(bindings, other ->
        other != one AND (other.item_slots = one.item_slots OR other.slots = one.slots AND one.slots & 3 = {_NAME})
    ))"""


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_match_terms: int = 13,
    min_item_terms: int = 5,
) -> DataFrame:
    """Check every document against `benchmark` (item_id, text), which is normalized like a corpus.

    A document leaks an item if consistent windows of `window` terms cover at least `min_match_terms` of
    the item's terms, or all of a shorter item. Returns one row per document with `contaminated`, the sorted
    leaked `item_ids`, and the best match's `matched_terms` and `changed_slots` (0 for an unmodified copy).

    Items with fewer than `min_item_terms` terms and windows that are mostly placeholders are
    indistinguishable from ordinary text; the former are ignored and the latter require identical slot
    values. Null and empty texts are never flagged, and an empty benchmark flags nothing.
    """
    if not 1 <= min_item_terms <= window <= min_match_terms:
        raise SettingsError(
            "the least item, the window and the least match must be positive and in this order"
        )
    spark = docs.sparkSession
    corpus = sanitize_utf8_documents(docs)
    checkpoints = Checkpointer(docs.sparkSession)
    items = sanitize_utf8_documents(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    )
    item_windows = _extract_template_windows(
        items, range(min_item_terms, window + 1), lambda keys: np.ones(len(keys), bool)
    )
    item_windows = checkpoints.save(
        item_windows.filter(col("width") == least("terms", lit(window)))
    )
    window_count, widths = item_windows.agg(count("*"), collect_set("width")).first()
    hash_filter = spark.sparkContext.broadcast(
        HashFilter.of(item_windows, "key", window_count)
    )

    doc_windows = checkpoints.save(
        _extract_template_windows(
            corpus, widths, lambda keys: hash_filter.value.passes(keys)
        ).drop("terms")
    )
    item_windows = item_windows.withColumnsRenamed(
        {"doc_id": "item_id", "place": "item_place", "slots": "item_slots"}
    )
    matches = _match_windows(
        doc_windows, checkpoints.save(_flag_boilerplate(item_windows, min_match_terms))
    )
    leaks = _consistent(matches).filter(
        col("matched_terms") >= least("terms", lit(min_match_terms))
    )
    best_match = F.max(
        struct("matched_terms", (-col("changed_slots")).alias("sameness"))
    ).alias("best")
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"), best_match
    )
    return corpus.join(leaks_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(best.matched_terms, 0) AS matched_terms",
        "coalesce(-best.sameness, 0) AS changed_slots",
    )


def _flag_boilerplate(item_windows: DataFrame, min_match_terms: int) -> DataFrame:
    """Flag each item's most frequent windows as `is_stock`, keeping their coverage below the leak threshold."""
    key_counts = (
        item_windows.groupBy("key")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    positions = expr("sequence(item_place, item_place + width - 1)")
    most_frequent_first = sort_array(
        collect_list(struct("holders", positions.alias("places"))), asc=False
    )
    items = (
        skew_safe_join(item_windows, key_counts, "key", "inner")
        .groupBy("item_id", "terms")
        .agg(most_frequent_first.alias("shared"))
    )
    boilerplate_sql = f"""
        aggregate(shared.places, CAST(array() AS array<int>), (stock, places) ->
            if(size(array_union(stock, places)) < least(terms, {min_match_terms}), array_union(stock, places), stock)
        ) AS stock"""
    with_boilerplate = item_windows.join(
        items.selectExpr("item_id", boilerplate_sql), "item_id", "left"
    )
    return with_boilerplate.select(
        *item_windows.columns,
        size(array_except(positions, "stock")).eqNullSafe(0).alias("is_stock"),
    )


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return matching windows for the document-item pairs that share a non-boilerplate window.

    Every leak includes a non-boilerplate window, so boilerplate windows are joined only for pairs that
    already match. This avoids a join explosion on phrases common to many items and documents.
    """
    is_informative_sql = "2 * size(slots) <= width OR slots = item_slots"
    seed_matches = doc_windows.join(
        item_windows.filter("NOT is_stock"), ["key", "width"]
    ).filter(is_informative_sql)
    boilerplate_candidates = (
        seed_matches.select("doc_id", "item_id")
        .distinct()
        .join(item_windows.filter("is_stock"), "item_id")
    )
    return seed_matches.unionByName(
        doc_windows.join(boilerplate_candidates, ["doc_id", "key", "width"]).filter(
            is_informative_sql
        )
    )


def _consistent(matches: DataFrame) -> DataFrame:
    """Per document and item, count the terms covered by windows with no slot conflicts in their passage."""
    matched_window = struct(
        "item_place", "width", arrays_zip("item_slots", "slots").alias("bindings")
    )
    passages = (
        matches.repartition("doc_id")
        .groupBy("doc_id", "item_id", "terms", col("place") - col("item_place"))
        .agg(collect_list(matched_window).alias("windows"))
        .withColumn("bindings", array_distinct(flatten("windows.bindings")))
    )
    # The explode generator makes Spark evaluate conflicts once per passage instead of once per window.
    with_conflicts = passages.withColumn(
        "clashing", explode(array(expr(_CONFLICTING_BINDINGS_SQL)))
    )
    covered_positions_sql = """
        array_distinct(flatten(transform(
            filter(windows, each -> NOT arrays_overlap(each.bindings, clashing)),
            each -> sequence(each.item_place, each.item_place + each.width - 1)
        )))"""
    changed_slots_sql = (
        "size(filter(bindings, one -> one.item_slots != one.slots)) - size(clashing)"
    )
    return with_conflicts.groupBy("doc_id", "item_id", "terms").agg(
        size(array_distinct(flatten(collect_list(expr(covered_positions_sql))))).alias(
            "matched_terms"
        ),
        F.max(expr(changed_slots_sql)).alias("changed_slots"),
    )


def _extract_template_windows(
    corpus: DataFrame,
    widths: Sequence[int],
    key_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the template windows whose hash passes `key_filter`, along with their slot values."""

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "text", SLICE_BYTES):
            yield from _scan(batch, widths, key_filter)

    return map_batches(corpus, scan_partition, _WINDOWS_SCHEMA)


def _scan(
    batch: pa.RecordBatch,
    widths: Sequence[int],
    key_filter: Callable[[np.ndarray], np.ndarray],
) -> Iterator[Columns]:
    words = terms(batch["text"])
    hashes, types = _hash_and_classify_terms(words)
    name_positions = np.flatnonzero(types == _NAME)
    for slot_types, min_names in ((types, 1), (types * (types != _NAME), 0)):
        slot_positions = np.flatnonzero(slot_types)
        template = hashes.copy()
        slot_values = (
            hashes[slot_positions].view(np.int64) & ~3 | slot_types[slot_positions]
        )
        template[slot_positions] = arrays.mix64(slot_types[slot_positions])
        for width in widths:
            keys = arrays.rolling_hash(template, width)
            start = np.flatnonzero(key_filter(keys))
            doc_index = np.searchsorted(words.bounds, start, "right") - 1
            valid = start + width <= words.bounds[doc_index + 1]
            valid &= (
                np.searchsorted(name_positions, start + width)
                - np.searchsorted(name_positions, start)
                >= min_names
            )
            start, doc_index = start[valid], doc_index[valid]
            first_slot = np.searchsorted(slot_positions, start)
            slot_counts = np.searchsorted(slot_positions, start + width) - first_slot
            yield (
                batch["doc_id"].take(doc_index),
                words.counts[doc_index],
                keys[start].view(np.int64),
                start - words.bounds[doc_index],
                np.full(len(start), width),
                arrays.to_lists(
                    slot_values[arrays.concat_ranges(first_slot, slot_counts)],
                    arrays.lengths_to_offsets(slot_counts),
                ),
            )


def _hash_and_classify_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each lowercased term and its slot type (0 if it is not a slot)."""
    raw_terms = words.values.view(pa.string())
    # ß uppercases to SS, so normalize it to ss.
    lowercased = pc.replace_substring(pc.utf8_lower(raw_terms), "ß", "ss")
    data, offsets = arrays.from_binary(raw_terms)
    is_number = in_ascii_range(data[offsets[:-1]], "0", "9") | np.asarray(
        pc.is_in(lowercased, pa.array(NUMBER_WORDS))
    )
    types = np.zeros(len(raw_terms), np.uint8)
    titlecase_positions = np.flatnonzero(pc.utf8_is_title(raw_terms))
    types[
        titlecase_positions[
            pc.utf8_length(raw_terms.take(titlecase_positions)).to_numpy() > 1
        ]
    ] = _NAME
    unit_candidates = np.setdiff1d(np.flatnonzero(is_number) + 1, words.bounds)
    types[
        unit_candidates[
            np.asarray(pc.is_in(lowercased.take(unit_candidates), pa.array(UNITS)))
        ]
    ] = _UNIT
    types[is_number] = _NUMBER
    return hash_words(lowercased), types
