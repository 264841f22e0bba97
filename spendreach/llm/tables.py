"""Schemas for the corpus tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from spendreach.schema import Table


def _table(name: str, **columns) -> Table:
    schema = StructType()
    for column, data_type in columns.items():
        schema.add(column, data_type)
    return Table(name, schema)


_ID = LongType()
_COUNT = LongType()
_TEXT = StringType()

DOCUMENTS = _table(
    "documents", doc_id=_ID, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_COUNT
)
LABELS = _table("labels", doc_id=_ID, quality=IntegerType(), toxic=IntegerType())
BENCHMARK = _table("benchmark", item_id=_TEXT, text=_TEXT)
PAGES = _table("pages", page_id=_ID, url=_TEXT, html=_TEXT)
EMBEDDINGS = _table("embeddings", vec_id=_ID, embedding=ArrayType(FloatType()))
