"""Composite string keys in the format used by analysts and dashboards.

Tables are joined on the individual columns. String keys are for output, and for matching lists
that are only available as strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendreach.functions.suppliers import filled
from spendreach.functions.text import is_present
from spendreach.schema import NAICS, PAIR, PROFILE, PSC

KEY_SEPARATOR = "_"


def has_pair() -> Column:
    """Return a predicate for rows with both a product code and an industry code."""
    return is_present(PSC) & is_present(NAICS)


def pair_key() -> Column:
    """Concatenate both codes into a key, e.g. ``R425_541611``; null if either is missing."""
    return F.when(has_pair(), F.concat_ws(KEY_SEPARATOR, *PAIR))


def addressability_key() -> Column:
    """Build the addressability key, e.g. ``R425_541611_S_YES_NO``; null if a code is missing.

    The pair is followed by the size, women-owned and veteran-owned flags, defaulted when missing.
    """
    return F.when(has_pair(), F.concat_ws(KEY_SEPARATOR, *PAIR, *map(filled, PROFILE)))
