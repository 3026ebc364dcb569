"""A Bloom filter that prunes most rows not matching a set of keys, without a shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.sources.scratch import materialize

# The false positive rate is about 1%, and rises once the filter reaches its maximum size.
KEYS_PER_WORD = 4
MAX_WORDS = 2_000_000


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter on `column` with `size` 64-bit words. The non-zero `words` are broadcast."""

    column: str
    size: int
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> "Sieve":
        """Build a filter from the only column of `keys_df`, whose type must match the rows'."""
        (column,) = keys_df.columns
        size = min(keys_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        by_word = keys_df.groupBy(_word(column, size).alias("_word"))
        return cls(
            column,
            size,
            materialize(by_word.agg(F.bit_or(_bloom_bitmask(column)).alias("_set"))),
        )

    def matches(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus a few false positives."""
        return self._where(rows, passing=True)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the exact complement of `matches`."""
        return self._where(rows, passing=False)

    def _where(self, rows: DataFrame, passing: bool) -> DataFrame:
        join_condition = _word(self.column, self.size) == F.col("_word")
        bitmask = _bloom_bitmask(self.column)
        might_contain = F.col("_set").bitwiseAND(bitmask).eqNullSafe(bitmask)
        joined = rows.join(F.broadcast(self.words), join_condition, "left")
        return joined.filter(might_contain if passing else ~might_contain).drop(
            "_word", "_set"
        )


def _word(column: str, size: int) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(column), 18), F.lit(size))


def _bloom_bitmask(column: str) -> Column:
    bit_positions = (
        f"int(shiftright(xxhash64({column}), {shift}) & 63)" for shift in (0, 6, 12)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
