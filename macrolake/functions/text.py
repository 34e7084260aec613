"""Text helpers for codes and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Greek letters spelled out in plain-text labels, in the order they are replaced.
GREEK_TO_ASCII = [("τ", "tau"), ("σ", "sigma"), ("π", "pi"), ("μ", "mu"), ("ρ", "rho")]


def ascii_names(col: Column | str) -> Column:
    """Spell out τ, σ, π, μ and ρ; every other character is left as it is."""
    out = F.col(col) if isinstance(col, str) else col
    for greek, ascii_name in GREEK_TO_ASCII:
        out = F.replace(out, F.lit(greek), F.lit(ascii_name))
    return out


def code_prefix(col: Column | str) -> Column:
    """The trimmed text before the first ``@`` (the whole text when there is none)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.substring_index(c, "@", 1))
