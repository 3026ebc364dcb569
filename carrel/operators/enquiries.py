"""Helpers for bulk library enquiries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The columns populated by each kind of enquiry.
COLUMNS_BY_KIND = {
    "search": ("author", "title_fragment"),
    "fine": ("transaction_id",),
    "history": ("member_id",),
    "peers": ("member_id",),
}


def filter_by_kind(enquiries: DataFrame, kind: str) -> DataFrame:
    """Filter enquiries to `kind`, selecting their id and the columns that kind populates."""
    return enquiries.filter(F.col("kind") == kind).select(
        "enquiry_id", *COLUMNS_BY_KIND[kind]
    )
