"""Benchmark decontamination in Spark SQL: find document passages that are near duplicates of a benchmark item.

1. Compute a SimHash fingerprint for each window with as many word shingles as an item. Shingles shared by more
   items get lower weights, and shingles that occur in no item of that size are ignored.
2. Split the fingerprints into blocks for multi-index hashing. Two fingerprints within the Hamming radius differ by
   at most radius / blocks bits in some block. The index holds every such variant of the item blocks, so no pair
   within the radius is missed.
3. Verify each candidate using the exact weighted Jaccard similarity of the shingles.

A window can only match if most of its shingles occur in the benchmark, so other windows are never generated.
Texts are read once and never shuffled; only the positions of matching shingles are.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.columns import evaluate_once
from pagepulse.llm.expressions import nested_literal, total
from pagepulse.operators.joins import broadcast_if_small, prepare_skew_join
from pagepulse.operators.ranking import top_per_group
from pagepulse.session import shuffle_partitions
from pagepulse.sources.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# A window at the similarity threshold differs from its item by 7 bits on average (standard deviation 2.5).
HAMMING_RADIUS = 15
BLOCKS, BLOCK_BITS = 8, 8
# The Bloom filter of benchmark shingles has at most 2 ** BLOOM_FILTER_BITS rows, regardless of benchmark size.
BLOOM_FILTER_BITS = 21
# Weight of a shingle that is unique to one item. Weights are integers so that sums are order-independent.
FULL_WEIGHT = 1000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return the best-matching window of ``text`` for each contaminated (``doc_id``, ``item_id``) pair.

    Each row has the window's ``first_word`` (zero-based, earliest on ties), Hamming ``distance`` and
    ``similarity``. Similarity is the weight of the shared shingles, counting duplicates, divided by the weight of
    the union: the item's shingles plus ``FULL_WEIGHT`` for each unmatched shingle in the window.

    Words are case-insensitive runs of letters and digits. A text shorter than a shingle counts as one shingle, so
    such an item only matches documents with exactly the same words. A document shorter than an item is a single
    window. Texts that are null or have no words never match. Rows sharing an ID, including null, are searched
    separately and reported together. Other columns are ignored, and the result is empty if either input is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    items = materialize(_prepare_benchmark_items(benchmark, shingle_words))
    item_count, shingle_count = items.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    vocabulary = items.select("size", F.inline("shingles")).distinct()

    prefiltered = _prefilter_shingles(
        _extract_shingles(documents, "doc_id", shingle_words), vocabulary
    )
    windows = _find_candidate_windows(
        prefiltered.join(broadcast_if_small(vocabulary, shingle_count), "shingle"),
        threshold,
    )
    candidates = _join_within_radius(windows, items, item_count, radius)
    item_shingles = items.select(
        "item_id", "item_text", F.col("shingles").alias("item_shingles")
    )
    verified = (
        candidates.join(broadcast_if_small(item_shingles, shingle_count), "item_text")
        .select(
            "doc_id",
            "item_id",
            "first_word",
            "distance",
            evaluate_once(_weighted_jaccard()).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
    order_by = [F.desc("similarity"), "first_word", "distance"]
    return top_per_group(verified, ["doc_id", "item_id"], order_by, 1).drop("place")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop rows whose ``doc_id`` is reported by :func:`find_contamination`, using a null-safe anti join."""
    contaminated = materialize(
        find_contamination(documents, benchmark, **kwargs).select("doc_id").distinct()
    )
    return documents.join(
        broadcast_if_small(contaminated, contaminated.count()),
        documents["doc_id"].eqNullSafe(contaminated["doc_id"]),
        "left_anti",
    )


def _extract_shingles(texts: DataFrame, id_col: str, shingle_words: int) -> DataFrame:
    """Return each ``shingle`` as a 64-bit hash with its ``position``, text hash and text ``length`` in shingles."""
    # Normalize the German sharp s to "ss", since uppercasing a passage turns it into "SS".
    normalized = F.replace(F.lower("text"), F.lit("ß"), F.lit("ss"))
    words = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    length = F.greatest(F.size("words") - (shingle_words - 1), F.lit(1))
    shingle = F.xxhash64(
        *[F.get("words", F.col("position") + offset) for offset in range(shingle_words)]
    )
    return (
        texts.select(id_col, "text", F.xxhash64("text").alias("text_hash"))
        .select(id_col, "text_hash", evaluate_once(words).alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("position", F.explode(F.sequence(F.lit(0), length - 1)))
        .select(
            id_col,
            "text_hash",
            length.alias("length"),
            "position",
            shingle.alias("shingle"),
        )
    )


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item with its text hash, ``size`` in shingles, weighted ``shingles`` and ``fingerprint``."""
    shingles = _extract_shingles(
        benchmark.select("item_id", "text").distinct(), "item_id", shingle_words
    )
    weight = F.ceil(FULL_WEIGHT / (1 + F.log(F.count_distinct("text_hash"))))
    return (
        shingles.join(
            prepare_skew_join(shingles.groupBy("shingle").agg(weight.alias("weight"))),
            "shingle",
        )
        .groupBy(
            "item_id",
            F.col("text_hash").alias("item_text"),
            F.col("length").alias("size"),
        )
        .agg(*_shingle_aggregates())
    )


def _shingle_aggregates() -> list[Column]:
    """Build aggregates for the weighted shingle list and its SimHash, where each bit is set by weighted majority."""
    bits = [
        f"shiftleft(bigint(2 * sum(weight * getbit(shingle, {bit})) > sum(weight)), {bit})"
        for bit in range(64)
    ]
    fingerprint = F.expr(" | ".join(bits))
    return [
        F.collect_list(F.struct("shingle", "weight")).alias("shingles"),
        fingerprint.alias("fingerprint"),
    ]


def _prefilter_shingles(shingles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Drop most out-of-vocabulary shingles using a bounded-size Bloom filter, with no false negatives."""
    slot = F.shiftrightunsigned("shingle", 64 - BLOOM_FILTER_BITS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = vocabulary.groupBy(slot.alias("slot")).agg(
        F.bit_or(bitmask).alias("marked")
    )
    might_contain = (slot == F.col("slot")) & (
        F.col("marked").bitwiseAND(bitmask) == bitmask
    )
    return shingles.join(F.broadcast(bloom_filter), might_contain).drop(
        "slot", "marked"
    )


def _find_candidate_windows(hits: DataFrame, threshold: float) -> DataFrame:
    """Return item-sized windows with enough benchmark hits, with their matching ``shingles`` and ``fingerprint``.

    Hits are grouped into overlapping chunks two windows long, so array sizes do not grow with document length.
    Windows start at a hit or finish at the end of the document, since advancing to the next hit loses no matches.
    A window that adds no hit over the one starting a word earlier cannot be more similar and is skipped.
    """
    chunk_keys = ["doc_id", "text_hash", "length", "size", "width", "stretch"]
    size = F.col("size")
    width = F.col("width")
    first_word = F.col("first_word")
    chunk_index = F.floor(F.col("position") / size)
    chunks = (
        hits.withColumn("width", F.least(size, "length"))
        .withColumn(
            "stretch",
            F.explode(F.sequence(F.greatest(chunk_index - 1, F.lit(0)), chunk_index)),
        )
        # Hits are small but expensive to process, so prevent AQE from coalescing these partitions by size.
        .repartition(shuffle_partitions(hits.sparkSession), *chunk_keys)
        .groupBy(*chunk_keys)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("position", "shingle", "weight"))
            ).alias("hits")
        )
        .withColumn("positions", evaluate_once(F.col("hits.position")))
    )

    def get_candidate_start(hit: Column, index: Column) -> Column:
        start = F.least(hit.position, F.col("length") - width)
        min_hits = F.greatest(F.floor(threshold * width), F.lit(1)).cast("int")
        has_enough_hits = F.get("hits", index + min_hits - 1).position < start + width
        follows_gap = ~F.get("positions", index - 1).eqNullSafe(hit.position - 1)
        may_improve = follows_gap | F.array_contains("positions", start + width - 1)
        return F.when(
            has_enough_hits & (F.floor(start / size) == F.col("stretch")) & may_improve,
            start,
        )

    return (
        chunks.withColumn(
            "first_word",
            F.explode(F.array_distinct(F.transform("hits", get_candidate_start))),
        )
        .filter(first_word.isNotNull())
        .select(*chunk_keys, "first_word", F.inline("hits"))
        .filter(F.col("position").between(first_word, first_word + width - 1))
        .groupBy(*chunk_keys, "first_word")
        .agg(*_shingle_aggregates())
    )


def _split_fingerprint(fingerprint: Column) -> Column:
    mask = (1 << BLOCK_BITS) - 1
    return F.array(
        *[
            F.shiftrightunsigned(fingerprint, block * BLOCK_BITS).bitwiseAND(mask)
            for block in range(BLOCKS)
        ]
    )


def _join_within_radius(
    windows: DataFrame, items: DataFrame, item_count: int, radius: int
) -> DataFrame:
    """Join each window once to every same-size ``item_text`` whose Hamming ``distance`` is at most ``radius``."""
    block_radius = radius // BLOCKS
    flip_masks = [
        sum(bits)
        for n in range(block_radius + 1)
        for bits in combinations([1 << bit for bit in range(BLOCK_BITS)], n)
    ]
    index = (
        items.select("item_text", "size", F.col("fingerprint").alias("item_print"))
        .distinct()
        .select(
            "*",
            F.posexplode(_split_fingerprint(F.col("item_print"))).alias(
                "block", "value"
            ),
        )
        .withColumn("flip", F.explode(nested_literal(flip_masks, "array<long>")))
        .select(
            "item_text",
            "item_print",
            "size",
            "block",
            F.col("value").bitwiseXOR(F.col("flip")).alias("value"),
        )
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_print"))
    block_matches = F.transform(
        _split_fingerprint(diff_bits), lambda block: F.bit_count(block) <= block_radius
    )
    return (
        windows.select(
            "*",
            F.posexplode(_split_fingerprint(F.col("fingerprint"))).alias(
                "block", "value"
            ),
        )
        .join(
            broadcast_if_small(index, item_count * BLOCKS * len(flip_masks)),
            ["size", "block", "value"],
        )
        .withColumn("distance", F.bit_count(diff_bits))
        .filter(
            (F.col("distance") <= radius)
            & (F.col("block") + 1 == F.array_position(block_matches, True))
        )
    )


def _weighted_jaccard() -> Column:
    """Compute the weighted Jaccard similarity of a window's ``shingles`` and the ``item_shingles`` as multisets.

    Both arrays are merged and sorted, with the item's occurrences of each shingle first. Each window occurrence
    is then paired with one unmatched item occurrence, if any remain.
    """

    def tag_entries(col_name: str, in_window: bool) -> Column:
        return F.transform(
            col_name,
            lambda entry: F.struct(entry.shingle, F.lit(in_window), entry.weight),
        )

    def make_accumulator(*values: Column) -> Column:
        return F.struct(*values).cast(
            "struct<shingle:long,spare:long,shared:long,weight:long>"
        )

    def merge_entry(acc: Column, entry: Column) -> Column:
        unmatched = F.when(acc.shingle == entry.shingle, acc.spare).otherwise(0)
        matched = (entry.in_window & (unmatched > 0)).cast("long")
        remaining = F.when(entry.in_window, unmatched - matched).otherwise(
            unmatched + 1
        )
        return make_accumulator(
            entry.shingle,
            remaining,
            acc.shared + matched,
            acc.weight + matched * entry.weight,
        )

    def compute_similarity(acc: Column) -> Column:
        item_weight = total(F.col("item_shingles"), lambda entry: entry.weight)
        return acc.weight / (item_weight + FULL_WEIGHT * (F.col("width") - acc.shared))

    entries = F.concat(
        tag_entries("item_shingles", False), tag_entries("shingles", True)
    )
    sorted_entries = F.sort_array(
        entries.cast("array<struct<shingle:long,in_window:boolean,weight:long>>")
    )
    return F.aggregate(
        sorted_entries,
        make_accumulator(*4 * [F.lit(0)]),
        merge_entry,
        compute_similarity,
    )
