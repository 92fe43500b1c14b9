"""Find the first and last trade in each time bucket using hash aggregation."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tapemill.functions import derive
from tapemill.functions.market import trade_sort_key
from tapemill.functions.times import MINUTE, to_micros, time_bucket_start


@dataclass(frozen=True)
class TimeBuckets:
    """Epoch-aligned time buckets, with trades ordered by event_time and then seq.

    A struct sort key would make Spark sort all trades, and a 128-bit decimal is slow. A trade's
    millisecond offset in its bucket and its seq are therefore packed into one BIGINT when they fit.
    Other trades fall back to a decimal key, and the two candidates are compared after aggregation.
    """

    width: timedelta = MINUTE

    def assign(self, ticks: DataFrame, ranked: str = "true") -> DataFrame:
        """Add the bucket start as `timestamp`. Only ticks matching `ranked` can open or close it."""
        offset = f"pmod(unix_micros(event_time), {to_micros(self.width)})"
        is_packable = f"{offset} % 1000 = 0 AND shiftright(seq, {self._seq_bits}) = 0"
        packed_rank = f"shiftleft({offset} div 1000, {self._seq_bits}) + seq"
        return derive(
            ticks,
            timestamp=time_bucket_start("event_time", self.width),
            short_rank=f"if(({ranked}) AND {is_packable}, {packed_rank}, NULL)",
            long_rank=f"if(NOT ({ranked}) OR {is_packable}, NULL, {trade_sort_key(offset, 'seq')})",
        )

    def prices(self) -> dict[str, str]:
        """Return aggregate expressions for a bucket's open, high, low and close."""
        return {
            "open": self._end_price("min", "<"),
            "high": "max(price)",
            "low": "min(price)",
            "close": self._end_price("max", ">"),
        }

    def end_ranks(self) -> dict[str, str]:
        """Return aggregate expressions for the sort keys of a bucket's opening and closing ticks."""
        return {
            "first_rank": f"least({self._widened('min(short_rank)')}, min(long_rank))",
            "last_rank": f"greatest({self._widened('max(short_rank)')}, max(long_rank))",
        }

    @property
    def _seq_bits(self) -> int:
        return 63 - (to_micros(self.width) // 1000).bit_length()

    def _widened(self, packed_rank: str) -> str:
        offset = f"shiftright({packed_rank}, {self._seq_bits}) * 1000"
        return trade_sort_key(offset, f"{packed_rank} % {2**self._seq_bits}")

    def _end_price(self, agg_func: str, comparison_op: str) -> str:
        widened_rank = self._widened(f"{agg_func}(short_rank)")
        decimal_rank = f"{agg_func}(long_rank)"
        return f"""
            if({decimal_rank} IS NULL OR {widened_rank} {comparison_op} {decimal_rank},
               {agg_func}_by(price, short_rank), {agg_func}_by(price, long_rank))"""
