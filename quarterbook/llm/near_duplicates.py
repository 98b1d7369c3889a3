"""Near-duplicate detection using SimHash, with meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance r have a midpoint within ceil(r / 2) of both. Each distinct
fingerprint is therefore expanded to all variants within that radius, and fingerprints that share a
variant become candidate pairs. Exact duplicates share a fingerprint and are deduplicated up front,
and the number of fingerprints per variant is bounded by the ball size, so there are no hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    min_by,
    struct,
    to_json,
)

from quarterbook.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    apply_text_udf,
    row_struct,
    exclude_documents,
)
from quarterbook.operators.identity import find_connected_components
from quarterbook.operators.joins import Lookup, join_lookup, build_sized_lookup
from quarterbook.sources.workspace import ScratchFolder, materialise

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 32_768


def simhash(shingle_words: int = SHINGLE_SIZE) -> Column:
    """Return the 64-bit SimHash of `text`: a bit is set if it is set in over half the shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Repeated shingles count each time.
    A text shorter than the shingle size is a single shingle. Null texts and texts with no words hash to 0.
    """
    return apply_text_udf(partial(_fingerprints, shingle_words), "long")


def _fingerprints(shingle_words: int, texts: Sequence[str]) -> list[int]:
    majority_bits = np.zeros((len(texts), 64), bool)
    for text_index, text in enumerate(texts):
        words = text.encode().lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority_bits[text_index] = 2 * bit_counts > len(hashes)
    return np.packbits(majority_bits).view(np.int64).tolist()


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return edges (low, high) that connect all `fingerprint` values within Hamming distance `max_distance`.

    Fingerprints that share a variant are paired only with the one nearest to it, rather than all pairwise.
    This preserves connectivity: if the variant is on a shortest path between a and b, the nearest fingerprint
    is no farther from either than they are from each other. Each distinct pair's distance is then verified.
    """
    radius = (max_distance + 1) // 2
    mask_values = [
        sum(1 << bit for bit in bits)
        for num_bits in range(radius + 1)
        for bits in combinations(range(64), num_bits)
    ]
    masks = lit(np.array(mask_values, np.uint64).view(np.int64))
    # Set the partition count explicitly: AQE would coalesce this small input, unaware of the explode's fan-out.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_fingerprints = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, "fingerprint")
    )
    exploded = distinct_fingerprints.select(
        "fingerprint", explode(masks).alias("flipped")
    )
    # Shuffle the bit mask instead of the fingerprint, because the masks compress far better.
    variants = exploded.selectExpr("fingerprint ^ flipped AS variant", "flipped")
    variant_window = Window.partitionBy("variant").orderBy(
        bit_count("flipped"), "flipped"
    )
    nearest_mask = first("flipped").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    collisions = variants.withColumn("nearest", nearest_mask).filter(
        "flipped != nearest"
    )
    endpoints_sql = "variant ^ flipped, variant ^ nearest"
    candidate_pairs = collisions.selectExpr(
        f"least({endpoints_sql}) AS low", f"greatest({endpoints_sql}) AS high"
    ).distinct()
    return candidate_pairs.filter(bit_count(expr("low ^ high")) <= max_distance)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, text_hash, fingerprint and component_id (the minimum doc_id in its cluster).

    Null texts and texts with no words have fingerprint 0 and form one cluster. Duplicate rows are preserved.
    Rows with a null id are clustered normally, and component_id is null only if every id in the cluster is
    null. Other columns are ignored, and empty input gives empty output. The text is never shuffled.
    """
    fingerprints, components = _find_fingerprint_components(
        docs, shingle_words, max_distance
    )
    return _with_component_minimum(
        fingerprints, components, col("doc_id"), "component_id"
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by `cluster_near_duplicates`.

    The row with the smallest doc_id is kept, nulls last. Ties are broken by text hash, then by the
    remaining columns.
    """
    fingerprints, components = _find_fingerprint_components(
        docs, shingle_words, max_distance
    )
    sort_key = struct(col("doc_id").isNull().alias("no_id"), *DOCUMENT_KEY)
    with_min_key = _with_component_minimum(fingerprints, components, sort_key, "best")
    key_counts = materialise(
        with_min_key.groupBy(
            *DOCUMENT_KEY, (col("best") == sort_key).alias("stays")
        ).count()
    )
    unique_docs = exclude_documents(docs, key_counts.filter("NOT stays OR count > 1"))
    duplicate_keys = key_counts.filter("stays AND count > 1").select(*DOCUMENT_KEY)
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_rows = join_lookup(
        docs.select(row_struct(), *document_key_columns()),
        build_sized_lookup(duplicate_keys),
        DOCUMENT_KEY,
    )
    deduplicated = duplicate_rows.groupBy(*DOCUMENT_KEY).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _find_fingerprint_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, Lookup]:
    """Return each row's key and fingerprint, and a lookup from linked fingerprints to their component's minimum."""
    scratch = ScratchFolder(docs.sparkSession)
    fingerprints = scratch.keep(
        docs.select(
            *document_key_columns(), simhash(shingle_words).alias("fingerprint")
        )
    )
    edges = build_fingerprint_edges(fingerprints, max_distance).selectExpr(
        "high AS node", "low AS parent"
    )
    components, is_small = find_connected_components(edges, scratch)
    return fingerprints, Lookup(
        components.selectExpr("node AS fingerprint", "parent AS root"), is_small
    )


def _with_component_minimum(
    fingerprints: DataFrame, components: Lookup, value: Column, output_column: str
) -> DataFrame:
    with_root = join_lookup(
        fingerprints, components, ["fingerprint"], "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    # Most components are singletons and need no row in the lookup.
    non_singletons = (
        with_root.groupBy("root")
        .agg(F.min(value).alias(output_column), count("*").alias("size"))
        .filter("size > 1")
    )
    minimums = build_sized_lookup(materialise(non_singletons.drop("size")))
    return join_lookup(with_root, minimums, ["root"], "left").withColumn(
        output_column, coalesce(output_column, value)
    )
