"""Binning of values against ascending bin edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comparison tolerance, so that rounding error in an interpolated edge cannot move tied values to another bin.
TOLERANCE = 1e-9

# Proportion assigned to an empty bin to avoid log(0).
EMPTY_BIN_PROPORTION = 1e-8


def bin_number(num_bins: int) -> Column:
    """Return the 1-based bin of the `value` column, given an `edges` column of at most `num_bins + 1` edges.

    Values below the range get 0 and values above it get null. Each bin includes its lower edge, and the last
    bin also includes its upper edge.
    """
    tolerance = f"{TOLERANCE!r}D"
    edge_cases = " ".join(
        f"WHEN value < get(edges, {index}) - {tolerance} THEN {index}"
        for index in range(num_bins)
    )
    last_bin_case = (
        f"WHEN value <= get(edges, size(edges) - 1) + {tolerance} THEN size(edges) - 1"
    )
    return F.expr(f"CASE {edge_cases} {last_bin_case} END")
