"""Extract the main text of web pages using templates learned per host (wrapper induction).

A host's distinct pages are hash-partitioned into cohorts of a few dozen, so even the largest host
is spread across all tasks. Each cohort learns a template from all its pages and applies it to them.
Duplicates land in the same cohort. If they cause skew, its rows are salted into splits (the
``share`` column), each of which receives all of the cohort's distinct pages and so learns the same
template. The extracted text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from io import SEEK_END
from tempfile import SpooledTemporaryFile
from typing import IO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendreach.llm.dom import Node, parse_page
from spendreach.llm.wrappers import SiteTemplate
from spendreach.operators.joins import LookupTable
from spendreach.sources.scratch import materialize

COHORT_PAGES = 40

# Target rows per split. This affects only partitioning, never the extracted text.
_SPLIT_ROWS = 1000

# Bytes of HTML a cohort keeps in memory, along with the parsed trees. The rest spills to a
# temporary file and is reparsed on each access.
_COHORT_BYTES = 4 * 2**20


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without ``www.``, or an empty string for a null URL."""
    host = F.regexp_extract(
        F.lower(url), r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)", 1
    )
    return F.coalesce(host, F.lit(""))


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` from each page's full ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are removed. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. A ``<br>`` also ends a block.

    Returns one row per input row, including duplicates; the text is empty if the page is null or
    has no article. Pages without a URL are treated as one host. A single-page host has no template,
    so extraction relies on its markup and text distribution. Duplicates do not affect any page's
    extracted text.
    """
    html = F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html")
    pages_with_host = pages.select(
        "page_id", "url", html, extract_host("url").alias("host")
    )
    return (
        _assign_cohort_splits(pages_with_host, cohort_pages)
        .groupBy("cohort", "share")
        .applyInArrow(
            _extract_split,
            pages.select("page_id", "url").schema.add("text", StringType()),
        )
    )


def _assign_cohort_splits(pages: DataFrame, cohort_pages: int) -> DataFrame:
    """Add ``cohort`` and ``share``, replicating a skewed cohort's pages to each split as examples."""
    pages = pages.withColumns(
        {"digest": F.xxhash64("html"), "partition": F.spark_partition_id()}
    )
    digest_counts = materialize(pages.groupBy("host", "digest").count())
    cohort_counts = digest_counts.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    large_hosts = LookupTable(cohort_counts.filter(F.col("cohorts") > 1))

    def with_cohort(df: DataFrame) -> DataFrame:
        cohort = F.concat_ws(
            "/", "host", F.pmod("digest", F.coalesce("cohorts", F.lit(1)))
        )
        return large_hosts.join_to(df, "host", "left").withColumn("cohort", cohort)

    num_splits = F.ceil(F.sum("count") / _SPLIT_ROWS).alias("shares")
    split_counts = with_cohort(digest_counts).groupBy("cohort").agg(num_splits)
    skewed_cohorts = LookupTable(split_counts.filter(F.col("shares") > 1))
    assigned_pages = with_cohort(pages)

    # Include the partition id in the salt so that even identical rows are spread across splits.
    salt = F.xxhash64("page_id", "url", "partition")
    salted_pages = skewed_cohorts.join_to(assigned_pages, "cohort", "left").withColumns(
        {
            "share": F.pmod(salt, F.coalesce("shares", F.lit(1))),
            "is_example": F.lit(False),
        }
    )
    split_ids = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    examples = (
        skewed_cohorts.join_to(assigned_pages.select("cohort", "html"), "cohort")
        .distinct()
        .select(
            "cohort", "html", split_ids.alias("share"), F.lit(True).alias("is_example")
        )
    )
    combined = salted_pages.unionByName(examples, allowMissingColumns=True)
    return combined.select("cohort", "share", "is_example", "page_id", "url", "html")


class _FileTextStore:
    """A key-value text store backed by a file that other stores may share."""

    def __init__(self, file: IO[bytes]) -> None:
        self._file = file
        self.places: dict[bytes, tuple[int, int]] = {}

    def put(self, key: bytes, data: bytes) -> None:
        if key not in self.places:
            self.places[key] = (self._file.seek(0, SEEK_END), len(data))
            self._file.write(data)

    def get(self, key: bytes) -> str:
        offset, size = self.places[key]
        self._file.seek(offset)
        return self._file.read(size).decode()


class _Cohort:
    """A cohort's distinct pages, exposed as a re-iterable collection of parsed trees."""

    def __init__(self, file: IO[bytes]) -> None:
        self._markup = _FileTextStore(file)
        self._room = _COHORT_BYTES
        self._trees: dict[bytes, Node] = {}

    def add(self, html: str) -> bytes:
        """Store the page if it is not already present, and return its key."""
        data = html.encode()
        key = sha256(data).digest()
        self._markup.put(key, data)
        return key

    def keys(self) -> list[bytes]:
        # Trees are merged sequentially, so sort to make the result independent of shuffle order.
        return sorted(self._markup.places)

    def __iter__(self) -> Iterator[Node]:
        return (self._trees.get(key) or self._parse(key) for key in self.keys())

    def _parse(self, key: bytes) -> Node:
        tree, (_, size) = parse_page(self._markup.get(key)), self._markup.places[key]
        if size <= self._room:
            self._trees[key] = tree
            self._room -= size
        return tree


def _extract_split(share: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with SpooledTemporaryFile(_COHORT_BYTES) as file:
        cohort = _Cohort(file)
        text_store = _FileTextStore(file)
        pending_batches = []
        for batch in share:
            keys = [cohort.add(html.as_py()) for html in batch["html"]]
            output_indices = pc.indices_nonzero(pc.invert(batch["is_example"]))
            # take() copies the rows, so the batch and its HTML can be freed.
            rows = batch.select(["page_id", "url"]).take(output_indices)
            pending_batches.append(
                (rows, [keys[i] for i in output_indices.to_pylist()])
            )
        template = SiteTemplate(cohort)
        for key, page in zip(cohort.keys(), cohort):
            text_store.put(key, "\n".join(template.extract(page)).encode())
        for rows, keys in pending_batches:
            yield rows.append_column(
                "text", pa.array(map(text_store.get, keys), pa.string())
            )
