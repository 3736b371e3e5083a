"""Near-duplicate detection by exact, tiled comparison of SimHash fingerprints.

Fingerprints are deduplicated first, then partitioned into tiles that each hold one population count (popcount).
Two tiles are compared exhaustively with NumPy's XOR and bit count. Tile pairs whose popcounts differ by more
than the Hamming radius cannot contain a match and are skipped.

That alone saves only half of the quadratic work, so tiles are built within LSH buckets. Fingerprints within radius
r match in k of any r + k disjoint bands of bits, and each LSH table is keyed on one combination of k bands (Manku
et al., 2007), so there are no false negatives. Band width and k grow with the corpus to keep bucket sizes stable:
radius 3 uses 4 tables for up to 500 million fingerprints, and 10 for up to 100 billion.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.columns import ceil_div
from pagepulse.llm.batches import map_slices
from pagepulse.operators.components import connected_components, spanning_stars
from pagepulse.operators.joins import broadcast_if_small, prepare_skew_join
from pagepulse.sources.workspace import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
HASH_SEED = 42
TILE_ROWS = 8192
# A fingerprint is shuffled to at most this many LSH tables. If that is too few, buckets get more tiles instead.
MAX_LSH_TABLES = 64
# Number of shingle hashes tallied, and of pairs compared, per NumPy call.
_VOTE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 18

_BUCKET_POPCOUNT_KEY = ["shelf", "ones"]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a signed integer.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in over half of the
    shingles' XXH64 hashes, including duplicates. A text shorter than a shingle counts as one shingle. A null text
    or one without words has fingerprint zero.
    """

    def fingerprint_slice(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text or b"", shingle_words)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return map_slices(text.cast("binary"), fingerprint_slice, "long")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _VOTE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(batch)
    return int(np.packbits(2 * bit_counts > num_hashes).view("<i8")[0])


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``doc_id`` and ``text``.

    See :func:`cluster_fingerprints`. Null and empty texts count as duplicates of each other. Other columns are ignored.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints), radius)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Documents are identified by id: all rows with a null id are kept, and rows sharing a retained id are deduplicated.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, radius).filter(
        F.col("doc_id").isNotNull()
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads"),
        F.count("*").alias("rows"),
    )
    duplicates = materialize(id_stats.filter(~F.col("leads") | (F.col("rows") > 1)))
    deduplicated_df = documents.join(
        broadcast_if_small(duplicates.select("doc_id"), duplicates.count()),
        "doc_id",
        "left_anti",
    )
    repeated_canonical_ids = duplicates.filter("leads").select("doc_id")
    if not repeated_canonical_ids.isEmpty():
        deduplicated_df = deduplicated_df.union(
            documents.join(
                repeated_canonical_ids, "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduplicated_df.to(documents.schema)


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to each ``doc_id`` and ``fingerprint``.

    Fingerprints share an edge if they differ in at most ``radius`` bits. Duplicate rows are preserved. A row with
    a null id still forms edges but never supplies the component id. Empty input gives empty output.
    """
    if not 0 <= radius < 64:
        raise ValueError(f"The radius must be from 0 to 63, not {radius}.")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    tile_pairs = build_tile_pairs(distinct_df.select("fingerprint"), radius, tile_rows)
    # A retried task may batch its pairs differently and emit different star edges. A shuffle could mix both attempts
    # and lose an edge, while a materialized table takes each task's rows from a single attempt.
    edges = materialize(
        tile_pairs.mapInArrow(
            partial(_link_tile_pairs, radius=radius), "node long, root long"
        )
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    canonical_ids = (
        roots.join(distinct_df, "fingerprint")
        .groupBy("root")
        .agg(F.min("first_id").alias("leader"))
    )
    components = distinct_df.join(
        roots.join(prepare_skew_join(canonical_ids), "root"), "fingerprint", "left"
    )
    return fingerprints.join(prepare_skew_join(components), "fingerprint").select(
        "doc_id", "fingerprint", F.coalesce("leader", "first_id").alias("component_id")
    )


def build_tile_pairs(fingerprints: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return the candidate tile pairs, ``one`` and ``other``, that may contain distinct fingerprints within the radius.

    Each (bucket, popcount) group is hash-partitioned into tiles of about ``tile_rows`` fingerprints,
    so a large cluster of near-duplicates is spread across many tiles and tasks.
    """
    buckets = lsh_buckets(
        F.col("fingerprint"), radius, math.ceil(fingerprints.count() / tile_rows)
    )
    bucketed_df = fingerprints.select(
        "fingerprint",
        F.explode(buckets).alias("shelf"),
        F.bit_count("fingerprint").alias("ones"),
    )
    tile_counts = bucketed_df.groupBy(*_BUCKET_POPCOUNT_KEY).agg(
        ceil_div(F.count("*"), tile_rows).alias("tiles")
    )
    tiles = materialize(
        bucketed_df.join(prepare_skew_join(tile_counts), _BUCKET_POPCOUNT_KEY)
        .groupBy(
            *_BUCKET_POPCOUNT_KEY,
            F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"),
        )
        .agg(F.collect_list("fingerprint").alias("other"))
    )
    probe_tiles = tiles.select(
        "shelf",
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
        F.struct("ones", "tile").alias("origin"),
        F.col("other").alias("one"),
    )
    candidate_pairs = probe_tiles.join(
        tiles.drop("other"), _BUCKET_POPCOUNT_KEY
    ).filter(F.col("origin") <= F.struct("ones", "tile"))
    return candidate_pairs.join(
        tiles.hint("merge"), [*_BUCKET_POPCOUNT_KEY, "tile"]
    ).select("one", "other")


def lsh_buckets(simhash: Column, radius: int, wanted: int) -> Column:
    """Return a fingerprint's LSH bucket ids. Any two fingerprints within the radius share at least one.

    There is one id per table (combination of bands), and each table has at least ``wanted`` buckets if possible.
    """
    required_bands = _count_required_bands(radius, wanted.bit_length())
    num_bands = radius + required_bands
    stride = 64 // num_bands
    band_width = min(stride, math.ceil(wanted.bit_length() / required_bands))
    bands = [
        F.shiftrightunsigned(simhash, i * stride).bitwiseAND((1 << band_width) - 1)
        for i in range(num_bands)
    ]
    keys = [
        reduce(lambda acc, band: F.shiftleft(acc, band_width) + band, subset)
        for subset in combinations(bands, required_bands)
    ]
    return F.array(
        *[key * len(keys) + table_index for table_index, key in enumerate(keys)]
    )


def _count_required_bands(radius: int, target_bits: int) -> int:
    """Return the fewest bands that together cover ``target_bits``, or come closest within ``MAX_LSH_TABLES``."""
    feasible_counts = [
        count
        for count in range(1, 65 - radius)
        if math.comb(radius + count, count) <= MAX_LSH_TABLES
    ]
    return max(
        feasible_counts,
        key=lambda count: min(target_bits, count * (64 // (radius + count))),
    )


def _link_tile_pairs(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs and yield star edges that preserve connectivity, instead of every matching pair."""
    for batch in batches:
        star_batches = [
            star_batch
            for left, right in zip(*batch.columns)
            for star_batch in _compare_tiles(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
        ]
        if star_batches:
            yield spanning_stars(*pa.concat_batches(star_batches).columns)


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> list[pa.RecordBatch]:
    """Return a tile pair's star edges as a single batch, or an empty list if nothing matches."""
    star_batches = []
    step = max(1, _PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), step):
        distances = np.bitwise_count(
            (left[start : start + step, None] ^ right).view(np.uint64)
        )
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        if len(rows):
            edges = pa.record_batch(
                {"node": left[start + rows], "root": right[columns]}
            )
            star_batches = [
                spanning_stars(*pa.concat_batches([*star_batches, edges]).columns)
            ]
    return star_batches
