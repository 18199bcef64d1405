"""Time windows that define a query's eligible candidates and bound their count in each cell."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most slots that fit in a 64-bit mask while leaving headroom for shifts.
_TIME_SLOTS = 62


@dataclass(frozen=True)
class UnboundedWindow:
    """No time constraint: every candidate is eligible for every query."""

    days = None

    def seekers(self, df: DataFrame) -> DataFrame:
        """Add the ``_epoch`` whose cells each query searches."""
        return df.withColumn("_epoch", F.lit(0))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Replicate each candidate to every ``_epoch`` whose queries could match it."""
        return df.withColumn("_epoch", F.lit(0))

    def cell_summary(self) -> list[Column]:
        """Return the aggregates a cell needs besides its count ``_n`` and bounding box."""
        return []

    def certain_count(self) -> Column:
        """Return the number of candidates in a cell guaranteed to be eligible for a query."""
        return F.col("_n")


@dataclass(frozen=True)
class LookbackWindow:
    """A candidate is eligible only if its ``day`` is 1 to ``days`` days before the query's.

    Time is bucketed into epochs of that length. A query's window covers the end of the previous
    epoch and the start of its own, so each candidate is indexed under its own epoch and the next.
    ``_t`` is the offset in days from the start of the epoch before ``_epoch``.
    """

    days: int

    def seekers(self, df: DataFrame) -> DataFrame:
        return self._in_epoch(df, F.floor(F.col("day") / self.days))

    def candidates(self, df: DataFrame) -> DataFrame:
        epoch = F.floor(F.col("day") / self.days)
        return self._in_epoch(df, F.explode(F.array(epoch, epoch + 1)))

    def _in_epoch(self, df: DataFrame, epoch: Column) -> DataFrame:
        day_offset = F.expr(f"CAST(day - (_epoch - 1) * {self.days} AS INT)")
        return df.withColumn("_epoch", epoch).withColumn("_t", day_offset)

    def cell_summary(self) -> list[Column]:
        """Aggregate the closest day on each side of the epoch start and a slot occupancy mask."""
        return [
            F.expr(f"max(CASE WHEN _t < {self.days} THEN _t END) AS _last_before"),
            F.expr(f"min(CASE WHEN _t >= {self.days} THEN _t END) AS _first_after"),
            F.expr(f"bit_or({self._slot_bit('_t')}) AS _slots"),
        ]

    def _slot_bit(self, offset_sql: str) -> str:
        return f"shiftleft(1L, CAST(({offset_sql}) * {_TIME_SLOTS} DIV {2 * self.days} AS INT))"

    def certain_count(self) -> Column:
        """Return a lower bound on a cell's eligible candidates, 0 only if there are none."""
        start_bit = self._slot_bit(f"_t - {self.days}")
        end_bit = self._slot_bit("_t")
        return F.expr(
            f"CASE WHEN _last_before >= _t - {self.days} OR _first_after < _t "
            f"THEN greatest(1, bit_count(_slots & ({end_bit} - 2 * {start_bit}))) ELSE 0 END"
        )
