"""Find near-duplicate pairs and groups with an exact, size-aware Jaccard join on shingle sets.

With shingles globally ordered rarest first, any two similar sets share two shingles within short
prefixes. This overlap join is split by set size. A light set enumerates the two-shingle subsets of its
prefix and joins only with sets that share a subset. A heavy set would have too many subsets, so it scans
the inverted lists of its prefix instead. The size boundary is chosen to minimize the combined cost.
Every candidate pair is then verified on all its shingles.

See Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    log2,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daylake.errors import SettingsError
from daylake.llm.components import find_connected_components
from daylake.llm.documents import broadcast_if_small, documents, exclude_ids
from daylake.llm.shingles import (
    compute_set_digests,
    sort_by_document_frequency,
    find_shared_shingles,
)
from daylake.llm.tasks import Checkpointer
from daylake.operators.lookup import skew_safe_join
from daylake.operators.ranking import top_per_group

# Number of prefix shingles a candidate pair must share, and therefore the size of a light set's subsets.
MIN_PREFIX_OVERLAP = 2
# Members of longer inverted lists are compared with one representative before candidate pairs are generated.
HOT_LIST_THRESHOLD = 32
# Number of candidate boundaries per doubling of the set size.
_CLASSES_PER_OCTAVE = 4
# Each subset row goes through three shuffles. A list entry is compared once, and only by the larger of two sets.
_SUBSET_COST, _ENTRY_COST = 3.0, 0.5


@dataclass(frozen=True)
class SimilarPairs:
    """Similarity join result. Documents with identical shingle sets form a class, identified by its minimum id.

    `members` has every document's `n_shingles` and `class_id`. `pairs` has one row per pair of similar
    classes, with `src` < `dst` and their `overlap` and `similarity`.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other documents each one is similar to."""
        class_sizes = self.members.groupBy("class_id").agg(count("*").alias("n_links"))
        directed_edges = self.pairs.selectExpr(
            "stack(2, src, dst, dst, src) AS (class_id, partner)"
        )
        inter_class_counts = skew_safe_join(
            directed_edges,
            class_sizes.withColumnRenamed("class_id", "partner"),
            "partner",
        ).drop("partner")
        intra_class_counts = class_sizes.withColumn("n_links", col("n_links") - 1)
        totals = (
            intra_class_counts.unionByName(inter_class_counts)
            .groupBy("class_id")
            .agg(F.sum("n_links").alias("n_links"))
        )
        return skew_safe_join(self.members, totals, "class_id").select(
            *self.members.columns, "n_links"
        )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the minimum id in its connected component.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two documents share an edge if the Jaccard
    similarity of their shingle sets is at least `threshold`, which must be above 0.5. A text shorter than
    a shingle counts as one shingle; a text that is null or has no words has no edges.

    Sets smaller than `boundary` are light. It defaults to a cost-based choice and never changes the result.
    """
    rule = _JaccardThreshold.of(threshold)
    checkpoints = Checkpointer(docs.sparkSession)
    members, sets = _deduplicate_sets(docs, shingle_words, rule, checkpoints)
    roots = find_connected_components(
        _find_connecting_edges(sets, rule, boundary, checkpoints)
    )
    checkpoints.release()
    return members.join(
        roots.withColumnRenamed("doc_id", "first"), "first", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "first", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> SimilarPairs:
    """Return all similar pairs, as defined in `group_near_duplicates`.

    A text that is null or has no words forms its own class. Exact duplicates add no pairs, but n distinct,
    mutually similar texts produce n(n - 1)/2. If only the groups are needed, `group_near_duplicates`
    finds them without enumerating every pair.
    """
    rule = _JaccardThreshold.of(threshold)
    checkpoints = Checkpointer(docs.sparkSession)
    members, sets = _deduplicate_sets(docs, shingle_words, rule, checkpoints)
    candidates = _generate_candidate_pairs(
        _build_prefix_index(sets, rule).withColumn("root", col("doc_id")),
        rule,
        boundary,
        checkpoints,
    )
    edges = _verify_pairs_with_overlap(candidates, sets, rule).selectExpr(
        "least(src, dst) AS src",
        "greatest(src, dst) AS dst",
        "overlap",
        "overlap / (src_size + dst_size - overlap) AS similarity",
    )
    pairs = Checkpointer(docs.sparkSession).save(edges)
    checkpoints.release()
    classes = members.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(first, doc_id) AS class_id"
    )
    return SimilarPairs(classes, pairs)


def find_min_cost_boundary(size_classes: list[tuple[int, float, float]]) -> int:
    """Return the size below which sets should be light, given (max size, light cost, heavy cost) per size class."""
    size_classes = sorted(size_classes)
    extra_costs = accumulate(
        (light_cost - heavy_cost for _, light_cost, heavy_cost in size_classes),
        initial=0,
    )
    return min(
        zip(extra_costs, [0, *(size + 1 for size, _, _ in size_classes)], strict=True)
    )[1]


@dataclass(frozen=True)
class _JaccardThreshold:
    """Jaccard threshold stored as the fraction `above` / `below`, so comparisons use integer arithmetic."""

    above: int
    below: int

    @classmethod
    def of(cls, threshold: float) -> _JaccardThreshold:
        if not 0.5 < threshold <= 1:
            raise SettingsError("the threshold must be above 0.5 and at most 1")
        return cls(*Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio())

    def slack(self, overlap: Column, size: Column) -> Column:
        """Return the other set's maximum size, scaled by `above`, for this overlap to meet the threshold."""
        return overlap * (self.above + self.below) - size * self.above

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return self.slack(overlap, size) >= other_size * self.above

    def within_reach(self, overlap: Column, size: Column) -> Column:
        """Return whether this overlap could meet the threshold with some other set."""
        return overlap * self.below >= size * self.above


def _deduplicate_sets(
    docs: DataFrame,
    shingle_words: int,
    rule: _JaccardThreshold,
    checkpoints: Checkpointer,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate documents by shingle set.

    Returns each document's set `size` and representative id (`first`), and the distinct sets with enough
    shared shingles to possibly meet the threshold.
    """
    if shingle_words < 1:
        raise SettingsError("shingles need at least one word")
    corpus = documents(docs)
    digests = checkpoints.save(compute_set_digests(corpus, shingle_words))
    representatives = (
        digests.filter("size > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    )
    members = Checkpointer(docs.sparkSession).save(
        skew_safe_join(digests, representatives, "digest").drop("digest")
    )
    distinct_sets = members.filter("doc_id = first").select("doc_id", "size")
    total_shingles = distinct_sets.agg(F.sum("size")).first()[0] or 0

    shared_shingles = find_shared_shingles(
        exclude_ids(corpus, members.filter("doc_id != first")),
        shingle_words,
        total_shingles,
    )
    eligible_sets = shared_shingles.join(distinct_sets, "doc_id").filter(
        rule.within_reach(col("shared"), col("size"))
    )
    return members, checkpoints.save(sort_by_document_frequency(eligible_sets))


def _find_connecting_edges(
    sets: DataFrame,
    rule: _JaccardThreshold,
    boundary: int | None,
    checkpoints: Checkpointer,
) -> DataFrame:
    """Return enough edges to recover the connected components, skipping pairs already known to be connected."""
    prefix_index = _build_prefix_index(sets, rule)
    seed_edges = checkpoints.save(
        _verify_pairs(_pair_hot_list_members(prefix_index, rule), sets, rule)
    )
    with_roots = prefix_index.join(
        broadcast_if_small(find_connected_components(seed_edges)), "doc_id", "left"
    )
    candidates = _generate_candidate_pairs(
        with_roots.withColumn("root", coalesce("root", "doc_id")),
        rule,
        boundary,
        checkpoints,
    )
    return checkpoints.save(_verify_pairs(candidates, sets, rule)).unionByName(
        seed_edges
    )


def _generate_candidate_pairs(
    prefix_index: DataFrame,
    rule: _JaccardThreshold,
    boundary: int | None,
    checkpoints: Checkpointer,
) -> DataFrame:
    """Run the heavy-light join to find pairs of sets with different roots and enough prefix overlap."""
    inverted_lists = checkpoints.save(_prune_inverted_lists(prefix_index, rule))
    is_light = col("size") < (
        _choose_boundary(inverted_lists) if boundary is None else boundary
    )
    subset_index = checkpoints.save(
        _prune_inverted_lists(
            _build_subset_index(inverted_lists.filter(is_light)), rule
        )
    )
    light_pairs = _meetings(subset_index, subset_index, rule).distinct()
    heavy_pairs = (
        _meetings(inverted_lists, inverted_lists.filter(~is_light), rule)
        .groupBy("src", "dst")
        .count()
    )
    return light_pairs.unionByName(
        heavy_pairs.filter(col("count") >= MIN_PREFIX_OVERLAP).drop("count")
    )


def _build_prefix_index(sets: DataFrame, rule: _JaccardThreshold) -> DataFrame:
    """Build an inverted index of prefix shingles by `key`.

    An entry's `reach` is an upper bound on a pair's overlap if it is among their first common shingles.
    """
    shared_count = F.size("shingles").cast("long")
    min_overlap = expr(f"(size * {rule.above} + {rule.below - 1}) div {rule.below}")
    prefix = F.slice(
        "shingles", 1, (shared_count - min_overlap + MIN_PREFIX_OVERLAP).cast("int")
    )
    entries = sets.select(
        "doc_id", "size", shared_count.alias("shared"), prefix.alias("prefix")
    )
    return entries.select(
        "doc_id", "size", "shared", posexplode("prefix").alias("place", "key")
    ).select(
        "key",
        "doc_id",
        "size",
        least("shared", col("shared") - col("place") + MIN_PREFIX_OVERLAP - 1).alias(
            "reach"
        ),
    )


def _pair_hot_list_members(
    prefix_index: DataFrame, rule: _JaccardThreshold
) -> DataFrame:
    """Pair each set in a hot list with one representative: the member with the lowest share of rarer shingles."""
    sort_key = struct(
        (-col("reach") / col("size")).alias("oddness"), "doc_id", "size", "reach"
    )
    representatives = prefix_index.groupBy("key").agg(
        count("*").alias("members"), F.min(sort_key).alias("centre")
    )
    return (
        skew_safe_join(
            prefix_index,
            representatives.filter(col("members") > HOT_LIST_THRESHOLD),
            "key",
            "inner",
        )
        .filter(col("doc_id") != col("centre.doc_id"))
        .filter(
            rule.links(least("reach", "centre.reach"), col("size"), col("centre.size"))
        )
        .groupBy(col("doc_id").alias("src"))
        .agg(F.min("centre")["doc_id"].alias("dst"))
    )


def _prune_inverted_lists(entries: DataFrame, rule: _JaccardThreshold) -> DataFrame:
    """Keep the entries that could still form a similar pair within their inverted list.

    `major` flags entries in the list's largest component, and `strangers` counts the entries a scan must
    compare. Adjacent shingles usually occur in the same documents. Among lists with identical members, only
    the first `MIN_PREFIX_OVERLAP` are kept, since no later one can be among any pair's first common shingles.
    """
    component_stats = entries.groupBy("key", "root").agg(
        count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max(rule.slack(col("reach"), col("size"))).alias("most_slack"),
        bit_xor(xxhash64("doc_id")).alias("membership"),
        F.sum("reach").alias("earliness"),
    )
    list_stats = component_stats.groupBy("key").agg(
        F.sum("members").alias("total"),
        F.max(struct("members", "root")).alias("largest"),
        F.min("least_size").alias("least_size"),
        F.max("most_slack").alias("most_slack"),
        bit_xor("membership").alias("membership"),
        F.sum("earliness").alias("earliness"),
    )
    multi_component_lists = list_stats.filter("largest.members < total")
    retained_lists = top_per_group(
        multi_component_lists,
        ["membership", "largest"],
        [desc("earliness"), col("key")],
        MIN_PREFIX_OVERLAP,
    )
    in_largest_component = col("root") == col("largest.root")
    scan_count = col("total") - when(
        in_largest_component, col("largest.members")
    ).otherwise(1)
    return (
        entries.join(retained_lists, "key")
        .filter(rule.links(col("reach"), col("size"), col("least_size")))
        .filter(col("most_slack") >= col("size") * rule.above)
        .select(
            "key",
            "doc_id",
            "root",
            "size",
            "reach",
            in_largest_component.alias("major"),
            scan_count.alias("strangers"),
        )
    )


def _choose_boundary(inverted_lists: DataFrame) -> int:
    entry_count = count("*").cast("double")
    costs = inverted_lists.groupBy("doc_id", "size").agg(
        (entry_count * (entry_count - 1) / 2 * _SUBSET_COST).alias("light"),
        F.sum(col("strangers") * _ENTRY_COST).alias("heavy"),
    )
    size_classes = costs.groupBy(floor(log2("size") * _CLASSES_PER_OCTAVE))
    return find_min_cost_boundary(
        [
            row[1:]
            for row in size_classes.agg(
                F.max("size"), F.sum("light"), F.sum("heavy")
            ).collect()
        ]
    )


def _build_subset_index(inverted_lists: DataFrame) -> DataFrame:
    """Build an inverted index keyed by the two-shingle subsets of each set's entries."""
    group_cols = ["doc_id", "root", "size"]
    entries_by_set = inverted_lists.groupBy(*group_cols).agg(
        sort_array(collect_list(struct("key", "reach"))).alias("entries")
    )
    return (
        entries_by_set.select(
            *group_cols, "entries", posexplode("entries").alias("place", "second")
        )
        .select(
            *group_cols,
            "second",
            explode(F.slice("entries", 1, "place")).alias("first"),
        )
        .selectExpr(
            *group_cols,
            "xxhash64(first.key, second.key) AS key",
            "least(first.reach, second.reach) AS reach",
        )
    )


def _meetings(
    listed: DataFrame, scanning: DataFrame, rule: _JaccardThreshold
) -> DataFrame:
    """Return a (src, dst) row for each list shared by a `scanning` set and a smaller candidate in `listed`.

    A list's largest component scans only the other components, avoiding a self-join of large clusters
    of near duplicates.
    """
    small = listed.filter(rule.links(col("reach"), col("size"), col("size"))).alias(
        "small"
    )
    large = scanning.withColumn(
        "major", expr("explode(if(major, array(false), array(false, true)))")
    ).alias("large")
    return (
        small.join(large, ["key", "major"])
        .filter(
            "small.root != large.root AND (small.size, small.doc_id) < (large.size, large.doc_id)"
        )
        .filter(
            rule.links(
                least("small.reach", "large.reach"),
                col("small.size"),
                col("large.size"),
            )
        )
        .selectExpr("small.doc_id AS src", "large.doc_id AS dst")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, rule: _JaccardThreshold
) -> DataFrame:
    return _verify_pairs_with_overlap(pairs, sets, rule).select("src", "dst")


def _verify_pairs_with_overlap(
    pairs: DataFrame, sets: DataFrame, rule: _JaccardThreshold
) -> DataFrame:
    """Return the pairs that meet the threshold, with their `overlap` and both set sizes."""
    for side in ("src", "dst"):
        pairs = pairs.join(sets.toDF(side, f"{side}_size", f"{side}_shingles"), side)
    overlap = F.size(array_intersect("src_shingles", "dst_shingles")).cast("long")
    return pairs.filter(
        rule.links(overlap, col("src_size"), col("dst_size"))
    ).withColumn("overlap", overlap)
