"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.llm.tables import DOCUMENTS
from spendreach.sources.tables import create_local_dataframe

# Names of the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """row text_hash draw key band _band _weight running group_total _salt _salts count place
    label features prediction probability raw best found content metadata row_key fingerprint leads
    source_key weight epochs host cohort width a.b`c""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba do ki lu me no pa ri so tu ve za"
) -> str:
    """Generate sentences of random synthetic words."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, deriving ``n_chars``."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or None) for row in rows
    ]
    return create_local_dataframe(spark, padded_rows, DOCUMENTS.schema).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, null IDs, and a duplicate."""
    duplicate_row = (9004, generate_text(9004, 30))
    blank_rows = [(9000, None), (9001, ""), (9002, " \n\t"), (None, None)]
    return [
        *blank_rows,
        (9003, generate_text(9003, 150_000)),
        duplicate_row,
        duplicate_row,
        (None, generate_text(9005, 30)),
    ]


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, each holding its own name."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, *output_columns]
        ),
    )


def assert_columns_preserved(rows: list) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def reference_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Compute a graph's connected components in plain Python."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return {frozenset(component) for component in component_by_node.values()}
