"""Three kinds of supplier filter, which differ in how they handle ``NO`` and missing values.

* A :class:`Profile` is an exact match: ``NO`` excludes ``YES``, and missing flags use defaults.
* A :class:`SetAside` filters only on enabled switches: a disabled switch matches every supplier.
* A factor splits the market into ``YES`` and ``NO``, excluding missing values from both groups.
"""

from __future__ import annotations

from dataclasses import asdict, astuple, dataclass
from functools import reduce
from itertools import product
from operator import and_
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendreach.functions.text import is_present
from spendreach.schema import EIGHT_A, FLAGS, PROFILE, SIZE, VETERAN, WOMEN

# The values that the extracts use for supplier size and for the yes/no flags.
SMALL, OTHER = "S", "O"
YES, NO = "YES", "NO"

# Defaults for missing profile flags. The 8(a) flag is never filled.
FLAG_DEFAULTS = {SIZE: OTHER, WOMEN: NO, VETERAN: NO}

# Maps each set-aside switch to its flag column and required value.
SET_ASIDE_FLAGS = {
    "sb": (SIZE, SMALL),
    "wo": (WOMEN, YES),
    "vo": (VETERAN, YES),
    "eighta": (EIGHT_A, YES),
}


def filled(flag: str) -> Column:
    """Fill a null or empty profile flag with its default. Unrecognised values are unchanged."""
    return F.when(is_present(flag), F.col(flag)).otherwise(FLAG_DEFAULTS[flag])


def qualifies(switch: str) -> Column:
    """Return whether the supplier satisfies the given set-aside switch; never null."""
    flag, required_value = SET_ASIDE_FLAGS[switch]
    return F.col(flag).eqNullSafe(required_value)


def flag_to_boolean(flag: str) -> Column:
    """Return true for ``YES`` or size ``S``, false for ``NO`` or size ``O``, and null otherwise."""
    true_values, false_values = (
        ([YES, SMALL], [NO, OTHER]) if flag == SIZE else ([YES], [NO])
    )
    return F.when(F.col(flag).isin(true_values), True).when(
        F.col(flag).isin(false_values), False
    )


@dataclass(frozen=True)
class Profile:
    """An exact combination of the supplier size, women-owned and veteran-owned flags."""

    size: str = OTHER
    women: str = NO
    veteran: str = NO

    reads: ClassVar[list[str]] = PROFILE
    label_names: ClassVar[list[str]] = PROFILE

    def __post_init__(self) -> None:
        if self.size not in (OTHER, SMALL) or not {self.women, self.veteran} <= {
            YES,
            NO,
        }:
            raise ValueError(f"{self} is no profile: give O or S, then YES or NO twice")

    def __str__(self) -> str:
        return f"{self.size}_{self.women}_{self.veteran}"

    @classmethod
    def parse(cls, text: str) -> Profile:
        """A profile such as ``S_YES_NO``; omitted trailing flags default to ``NO``."""
        return cls(*text.split("_", 2))

    def labels(self) -> list[Column]:
        """Return the profile as three literal columns."""
        return [F.lit(value).alias(flag) for flag, value in zip(PROFILE, astuple(self))]

    def matches(self) -> Column:
        """Return whether a row matches this profile exactly, using defaults for missing flags."""
        return reduce(
            and_, (filled(flag) == value for flag, value in zip(PROFILE, astuple(self)))
        )


@dataclass(frozen=True)
class SetAside:
    """Switches that require a small, women-owned, veteran-owned or 8(a) supplier."""

    sb: bool = False
    wo: bool = False
    vo: bool = False
    eighta: bool = False

    reads: ClassVar[list[str]] = FLAGS
    label_names: ClassVar[list[str]] = list(SET_ASIDE_FLAGS)

    def __str__(self) -> str:
        return "+".join(self.required) or "none"

    @classmethod
    def parse(cls, text: str) -> SetAside:
        """Any of ``sb``, ``wo``, ``vo`` and ``eighta`` joined by ``+``, or ``none``."""
        switches = [] if text == "none" else text.split("+")
        if not set(switches) <= set(SET_ASIDE_FLAGS):
            raise ValueError(
                f"{text} is no set-aside: join any of {', '.join(SET_ASIDE_FLAGS)} with +"
            )
        return cls(**dict.fromkeys(switches, True))

    @property
    def required(self) -> list[str]:
        """The names of the enabled switches."""
        return [switch for switch, enabled in asdict(self).items() if enabled]

    def labels(self) -> list[Column]:
        """Return the switches as four literal columns."""
        return [
            F.lit(enabled).alias(switch) for switch, enabled in asdict(self).items()
        ]

    def matches(self) -> Column:
        """Return whether a row satisfies every enabled switch."""
        return reduce(and_, map(qualifies, self.required), F.lit(True))


PROFILES = tuple(
    Profile(*values) for values in product((OTHER, SMALL), (YES, NO), (YES, NO))
)
SET_ASIDES = tuple(
    SetAside(*values) for values in product((False, True), repeat=len(SET_ASIDE_FLAGS))
)
