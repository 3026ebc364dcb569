"""Page skipping for selective key lookups in sorted Parquet files.

Parquet stores min/max statistics for every page. Comparison predicates use them to skip pages, but
an IN list skips only pages outside the list's overall range. Keys are therefore expressed as
comparisons, nested as a binary search so that only a few are evaluated for each decoded row.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

# Maximum rows per page, which determines the cost of looking up one key in a file.
PAGE_ROWS = 4_096

# With many more ranges than this, the generated code would exceed the JVM method size limit.
MAX_SPANS = 400

# An inclusive range of IDs or strings.
Span = tuple[int, int] | tuple[str, str]


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for sorted files that uses small, zstd-compressed pages."""
    return rows.write.options(
        **{"parquet.page.row.count.limit": PAGE_ROWS, "compression": "zstd"}
    )


def within(column: str, spans: Iterable[Span]) -> Column:
    """Build a predicate that matches a column against 1 to `MAX_SPANS` non-overlapping ranges."""
    literals = [
        (_to_sql_literal(start), _to_sql_literal(end)) for start, end in sorted(spans)
    ]
    bounds = f"{column} >= {literals[0][0]} AND {column} <= {literals[-1][1]}"
    return F.expr(f"{bounds} AND {_build_span_predicate(column, literals)}")


def _build_span_predicate(column: str, spans: Sequence[tuple[str, str]]) -> str:
    if len(spans) == 1:
        return "true"
    lower = spans[: len(spans) // 2]
    upper = spans[len(spans) // 2 :]
    return (
        f"({column} <= {lower[-1][1]} AND {_build_span_predicate(column, lower)}"
        f" OR {column} >= {upper[0][0]} AND {_build_span_predicate(column, upper)})"
    )


def _to_sql_literal(value: int | str) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
    )
