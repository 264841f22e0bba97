"""Dealing records into weighted shards by rendezvous hashing, with built-in functions only.

Every shard bids for a record with a number drawn from the record's key and the shard's own id, and
the best bid wins. No bid depends on any other shard or record, so a new shard takes records only
into itself, and a retired one gives away only its own.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.functions.text import as_column
from spendreach.llm.rows import pack, unpack
from spendreach.operators.joins import LookupTable
from spendreach.operators.ranking import running_total
from spendreach.sources.scratch import materialize

# Each shard is numbered in so many independent bands.
NUM_BANDS = 1024

# More rows than this with one key and content are a crowd, which is numbered in parts of this size.
HOT_KEY_ROWS = 100_000

_FRACTION_BITS = 52


def rendezvous_shard(key: Column | str, shards: int | Mapping[int, float]) -> Column:
    """The shard that a key belongs to, among so many equal ones or among ids with weights.

    A shard's expected share of the keys is its share of the weights. Keys count by their text, so 7
    and "7" go together, and so do all null keys.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    key_hash = F.xxhash64(as_column(key).cast("string"))

    def bid(shard: Column, weight: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key_hash, shard), 64 - _FRACTION_BITS)
        uniform = (bits + 0.5) / 2**_FRACTION_BITS
        return F.struct((-weight / F.ln(uniform)).alias("bid"), shard.alias("shard"))

    sizes = F.lit([float(weight) for weight in weights.values()])
    return F.array_max(F.zip_with(F.lit(list(weights)), sizes, bid))["shard"]


def assign_shards(
    rows: DataFrame,
    shards: int | Mapping[int, float],
    key: Column | str = "doc_id",
    content: Column | str = "text",
    bands: int = NUM_BANDS,
    crowd_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add each row's ``shard``, by :func:`rendezvous_shard`, and its ``slot`` there, from 0.

    Slots have no gaps, and follow a hash of key and ``content``: a shuffled order that reruns agree
    on. That hash also spreads the numbering of a shard, or of a very common key, over many tasks.
    Rows with null keys or contents are placed like any others, and rows that are equal in both take
    neighbouring slots; beyond ``crowd_rows`` of them, they too are shared among tasks. The input is
    read three times, so it must be the same each time.
    """
    draw = F.xxhash64(as_column(key).cast("string"), content)
    placed = pack(
        rows, shard=rendezvous_shard(key, shards), draw=draw, key=as_column(key)
    )
    banded = _split_hot_keys(
        placed.withColumn("band", F.pmod("draw", F.lit(bands))), crowd_rows
    )
    numbered = running_total(
        banded, ["shard"], F.col("band"), ["draw", "key"], F.lit(1)
    )
    return unpack(numbered, shard=F.col("shard"), slot=F.col("running") - 1)


def _split_hot_keys(banded: DataFrame, crowd_rows: int) -> DataFrame:
    """Give each crowd, whose rows no hash of theirs can part, several bands of its own."""
    parts = F.ceil(F.count("*") / crowd_rows).alias("parts")
    crowds = materialize(banded.groupBy("draw").agg(parts).filter(F.col("parts") > 1))
    if crowds.isEmpty():
        return banded
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("parts"))
    own = F.when(F.col("parts").isNotNull(), F.struct("draw", part.alias("part")))
    marked = LookupTable(crowds, is_stored=True).join_to(banded, "draw", "left")
    # A part follows from a row's position, so it is stored before any task relies on it.
    return materialize(marked.withColumn("band", F.struct("band", own.alias("crowd"))))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Store the result of :func:`assign_shards` in a new folder, in order of slot.

    Each file lies in ``shard=<s>/part=<p>`` and starts at slot ``p * rows_per_file``.
    """
    parts = sharded.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    in_order = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    in_order.write.partitionBy("shard", "part").parquet(path)
