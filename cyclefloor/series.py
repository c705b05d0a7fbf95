"""Panel definitions: the key, time and value columns and the window specs built on them."""

from dataclasses import dataclass, replace

from pyspark.sql import Window, WindowSpec
from pyspark.sql.functions import desc


@dataclass(frozen=True)
class Series:
    """The key, time and value column names of a long-format time series table.

    A panel has at most one row per key and time, so the number of periods bounds the size of each
    window partition regardless of skew in the raw data. The windows below rely on this to scale,
    so aggregate raw observations into a panel before using them.
    """

    keys: tuple[str, ...]
    time: str
    value: str

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("keys must be a non-empty tuple of column names")

    def split_by(self, *keys: str) -> "Series":
        """Return a copy with additional key columns, such as a measure or a scenario."""
        return replace(self, keys=(*self.keys, *keys))

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.time]

    @property
    def group(self) -> WindowSpec:
        """Unordered window partitioned by the series keys."""
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        """Window partitioned by the series keys and ordered by time."""
        return self.group.orderBy(self.time)

    @property
    def so_far(self) -> WindowSpec:
        """Cumulative window from the start of the series through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def from_here(self) -> WindowSpec:
        """Reverse cumulative window from the end of the series back through the current row.

        The sort is descending because Spark recomputes an unbounded-following frame for every
        row, whereas a cumulative frame takes a single pass.
        """
        descending_window = self.group.orderBy(desc(self.time))
        return descending_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    @property
    def whole(self) -> WindowSpec:
        """Window over the entire series, ordered by time for reproducible floating-point sums."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


QUARTERLY_RATES = Series(keys=("country",), time="quarter", value="urate")
# The same panel with integer quarters, which Spark can subtract and aggregate without sorting.
NUMBERED_RATES = Series(keys=("country",), time="period", value="urate")
FEED_RATES = Series(keys=("country", "series_id"), time="obs_day", value="urate")
