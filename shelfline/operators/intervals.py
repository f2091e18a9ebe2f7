"""Join two tables on overlapping intervals, without comparing all pairs within a key.

Time is divided into bins and each interval is exploded into the bins it covers, which makes the
range join an equi-join. Two intervals may share many bins. A pair is kept only in the bin where its
overlap starts, so no deduplication is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, TimestampType

from shelfline.operators.skew import ROWS_PER_SLICE, salted_join

_TO_NUMERIC_FUNCTIONS = {DateType(): "unix_date", TimestampType(): "unix_micros"}


@dataclass(frozen=True)
class Intervals:
    """Rows with a closed interval from the column ``first`` to the column ``last``.

    Dates are measured in days and timestamps in microseconds; integers are used as is. A row with
    a null endpoint, or one that ends before it starts, overlaps nothing.
    """

    rows: DataFrame
    first: str
    last: str

    def in_bins(self, bin_width: int, bounds_col: str) -> DataFrame:
        """Explode each row into one per covered ``_bin``, with numeric bounds in ``bounds_col``."""
        start, end = (
            f"bigint({_TO_NUMERIC_FUNCTIONS.get(self.rows.schema[column].dataType, '')}({column}))"
            for column in (self.first, self.last)
        )
        return self.rows.where(f"{start} <= {end}").selectExpr(
            "*",
            f"struct({start} AS first, {end} AS last) AS {bounds_col}",
            f"explode(sequence({_bin_index_expr(start, bin_width)}, {_bin_index_expr(end, bin_width)})) AS _bin",
        )


def _bin_index_expr(value_expr: str, bin_width: int) -> str:
    return f"({value_expr} - pmod({value_expr}, {bin_width})) div {bin_width}"


def overlap_join(
    left: Intervals,
    right: Intervals,
    keys: Sequence[str],
    bin_width: int,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Join rows with equal ``keys`` and overlapping intervals, adding the ``overlap`` length.

    Non-key columns must have distinct names. ``bin_width`` only affects performance, which is best
    near the typical interval length. Skewed bins of ``left`` are salted across tasks; ``left`` is
    read twice, so it should be materialized.
    """
    if bin_width < 1:
        raise ValueError("bins must be at least 1 wide")
    binned = left.in_bins(bin_width, "_left"), right.in_bins(bin_width, "_right")
    pairs = salted_join(
        *binned, [*keys, "_bin"], ", ".join(left.rows.columns), rows_per_slice
    )
    start = "greatest(_left.first, _right.first)"
    end = "least(_left.last, _right.last)"
    return pairs.where(
        f"{start} <= {end} AND _bin = {_bin_index_expr(start, bin_width)}"
    ).selectExpr("* EXCEPT (_bin, _left, _right)", f"{end} - {start} + 1 AS overlap")
