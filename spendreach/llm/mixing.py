"""Mix sources to target weights by capped water-filling, using only built-in functions.

A size budget is allocated to sources by weight, capped at a maximum number of epochs per source.
Each source is repeated for as many full epochs as fit its target, and a seeded sample fills the
remainder. Planning uses only sizes, and no source is ever collected or shuffled into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.functions.text import as_column
from spendreach.llm.rows import pack, unpack
from spendreach.operators.joins import lookup_join
from spendreach.operators.ranking import running_total
from spendreach.sources.scratch import materialize

MAX_EPOCHS = 3.0

# Each source's running total of document sizes is computed in 2**_BAND_BITS independent bands.
_BAND_BITS = 12


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, as a ``long``. Returns 0 for null text."""
    num_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, in code-point order with nulls last."""
    sources = docs.select(
        F.col("source").isNull().alias("is_null"), "source"
    ).distinct()
    sort_cols = ["is_null", "source"]
    partitioned = sources.repartitionByRange(*sort_cols).withColumn(
        "range", F.spark_partition_id()
    )
    numbered = running_total(
        materialize(partitioned), [], F.col("range"), sort_cols, F.lit(1)
    )
    index = ((F.col("running") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(map(float, cycle))), index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | str,
    id_col: Column | str = "doc_id",
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` size and each document's number of ``copies``.

    ``weights`` maps each ``source`` to a ``weight``. Null is treated as a regular source, weights
    for the same source are summed, and a source with no positive weight or a size of 0 gets no
    copies. Targets sum to ``share`` of the total size, or less if every source is capped at
    ``max_epochs`` times its size.

    Extra copies go to the first documents when ordered by a hash of ``seed`` and ``id_col``, so the
    result is deterministic and a source misses its target by at most half a document. Rows with the
    same source and id are treated as one document. A null ``size`` counts as 0.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError(
            "the share must not be negative, and max_epochs must be positive"
        )
    sample_hash = F.xxhash64(F.lit(seed), id_col)
    size = F.coalesce(as_column(size).cast("long"), F.lit(0))
    doc_sizes = materialize(
        docs.select(
            _null_safe_source_key(), sample_hash.alias("draw"), size.alias("size")
        )
        .groupBy("source_key", "draw")
        .agg(F.sum("size").alias("size"))
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    targets = _allocate_targets(sources, share, max_epochs)
    mix_plan = targets.join(
        _compute_sampling_cutoffs(doc_sizes, targets), "source_key", "left"
    )
    keyed_docs = pack(docs, source_key=_null_safe_source_key(), draw=sample_hash)
    joined = lookup_join(keyed_docs, mix_plan, "source_key", "left")
    copies = F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(
        0
    )
    return unpack(
        joined, source_size=F.col("source_size"), target=F.col("target"), copies=copies
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies from 0 in ``epoch``."""
    selected = mixed.filter(F.col("copies") > 0)
    return selected.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _null_safe_source_key() -> Column:
    """Build a null-safe join key, so that a null source matches only another null source."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _allocate_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, split into full ``epochs`` and a remainder, ``rest``.

    The water-filling level is the allocation per unit of weight. Each iteration clamps the sources
    that reach their cap at the current level, then raises the level to distribute the remaining
    budget across the other sources.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = (
            F.sum(size) * share
            - F.sum(F.when(is_capped, size).otherwise(0)) * max_epochs
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = F.least(weight * level, cap)
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _compute_sampling_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash cutoff at which each source's cumulative size is closest to ``rest``."""
    band = F.shiftright("draw", 64 - _BAND_BITS)
    cumulative_sizes = running_total(
        doc_sizes, ["source_key"], band, ["draw"], F.col("size")
    )
    return (
        lookup_join(
            cumulative_sizes, targets.select("source_key", "rest"), "source_key"
        )
        .filter(F.col("running") - F.col("size") / 2 < F.col("rest"))
        .groupBy("source_key")
        .agg(F.max("draw").alias("last_draw"))
    )
