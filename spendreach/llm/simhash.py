"""Near-duplicate document detection using SimHash over word shingles.

Grouping reads the text once and never shuffles it. Fingerprints are deduplicated before comparison,
so a text with millions of copies needs no more comparisons than a unique one.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.llm.batches import map_texts
from spendreach.llm.components import connected_components
from spendreach.llm.hamming_tiles import FINGERPRINT_BITS, build_similarity_edges
from spendreach.llm.rows import pack, unpack
from spendreach.operators.joins import lookup_join
from spendreach.operators.ranking import top_per_group
from spendreach.sources.scratch import materialize

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a text as a ``long``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including repeats.
    Text is split on ASCII whitespace and only A-Z are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "long", text)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)
        )
        num_shingles = 0
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(batch)
        majority_bits[row] = 2 * bit_counts > num_shingles
    return pa.array(np.packbits(majority_bits).view("<i8"))


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per document.

    Groups are the connected components of documents whose fingerprints are within Hamming distance
    ``radius``. ``component_id`` is the component's smallest ``doc_id``, and is null only if all its
    ids are null. Texts with no words are grouped like any others. Duplicate rows are preserved and
    count towards the component size.
    """
    members_df = _assign_components(docs_df, shingle_words, radius)
    return members_df.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest ``doc_id`` is kept as the canonical row. Ties are broken by hash.
    """
    duplicates_df = _assign_components(docs_df, shingle_words, radius).filter(
        F.col("component_size") > 1
    )
    dedup_flags_df = materialize(
        duplicates_df.groupBy(
            "row_key", (F.col("row_key") == F.col("leader_key")).alias("leads")
        )
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
        .drop("count")
    )
    flagged_df = lookup_join(
        pack(docs_df, row_key=_row_key()), dedup_flags_df, "row_key", "left"
    )
    retained_df = unpack(flagged_df.filter(F.col("leads").isNull()))
    if dedup_flags_df.filter("leads").isEmpty():
        return retained_df
    # These canonical rows repeat with the same id and text, so deduplicating them needs a shuffle.
    deduped_df = top_per_group(
        flagged_df.filter("leads"), ["row_key"], [F.xxhash64(F.to_json("row"))], 1
    )
    return retained_df.union(unpack(deduped_df))


def _row_key() -> Column:
    """Build a key that distinguishes documents even when ids are null or duplicated."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text")))


def _assign_components(
    docs_df: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each document's fingerprint with its component's id, size and canonical row key."""
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs_df.select("doc_id", _row_key().alias("row_key"), simhash)
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )

    components_df = connected_components(
        build_similarity_edges(distinct_df, radius)
    ).toDF("fingerprint", "component")
    # Most documents are singletons, so filter them out before aggregating.
    duplicates_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("n") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_df = duplicates_df.groupBy("component").agg(
        F.min("first")["doc_id"].alias("component_id"),
        F.min("first")["row_key"].alias("leader_key"),
        F.sum("n").alias("component_size"),
    )
    lookup_df = lookup_join(
        duplicates_df.select("fingerprint", "component"), canonical_df, "component"
    )
    return lookup_join(
        fingerprints_df, lookup_df.drop("component"), "fingerprint", "left"
    ).withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )
