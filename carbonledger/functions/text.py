"""String expressions for region handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_region(raw: Column | str, suffix: str) -> Column:
    """Remove every literal, case-sensitive occurrence of ``suffix``.

    A plain replace, not a regex: the dots in a domain suffix must not match
    other characters. NULL stays NULL.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.replace(c, F.lit(suffix), F.lit(""))


def in_values(col: Column | str, values: tuple[str, ...] | list[str]) -> Column:
    """True when ``col`` equals one of ``values`` exactly; NULL gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(values)), F.lit(True)).otherwise(F.lit(False))


def default_label(col: Column | str, label: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(label))
