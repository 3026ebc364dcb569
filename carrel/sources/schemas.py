"""Schemas for all tables, and constraints for the stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

BOOK_SCHEMA = {
    "book_id": "bigint",
    "title": "string",
    "author": "string",
    "publisher": "string",
    "publication_year": "date",
    "isbn": "string",
    "category": "string",
    "total_copies": "int",
    "available_copies": "int",
    "price": "decimal(6,2)",
}
MEMBER_SCHEMA = {
    "member_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "phone": "string",
    "address": "string",
    "membership_date": "date",
    "membership_type": "string",
}
LOAN_ID_SCHEMA = {
    "transaction_id": "bigint",
    "member_id": "bigint",
    "book_id": "bigint",
}
LOAN_IMAGE_SCHEMA = {
    "issue_date": "date",
    "due_date": "date",
    "return_date": "date",
    "fine_amount": "decimal(12,2)",
    "status": "string",
}
LOAN_SCHEMA = {**LOAN_ID_SCHEMA, **LOAN_IMAGE_SCHEMA}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def sql_text(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_export_schema(columns: Mapping[str, str]) -> dict[str, str]:
    """Build a branch export schema, with row and batch numbers and dates and amounts as strings."""
    raw_columns = {
        name: data_type if data_type.endswith("int") else "string"
        for name, data_type in columns.items()
    }
    return {"row_no": "bigint", "batch_id": "bigint", **raw_columns}


def _build_feed_schema(**columns: str) -> dict[str, str]:
    """Build a feed schema. `seq` is the arrival order; `event_time` is set by the circulation desk."""
    return {"seq": "bigint", "event_time": "timestamp", **columns}


# Core tables that hold the library's state.
STORED_SCHEMAS = {
    "books": BOOK_SCHEMA,
    "members": MEMBER_SCHEMA,
    "loans": LOAN_SCHEMA,
    "loan_archive": LOAN_SCHEMA,
}

# Inputs from upstream systems: exports, feeds and enquiries.
INPUT_SCHEMAS = {
    "book_imports": _build_export_schema(BOOK_SCHEMA),
    "member_imports": _build_export_schema(MEMBER_SCHEMA),
    "loan_imports": _build_export_schema(LOAN_SCHEMA),
    "member_applications": _build_feed_schema(
        **{c: MEMBER_SCHEMA[c] for c in MEMBER_SCHEMA if c != "membership_date"}
    ),
    "circulation": _build_feed_schema(
        kind="string", member_id="bigint", book_id="bigint"
    ),
    "loan_updates": _build_feed_schema(
        transaction_id="bigint", new_status="string", new_return_date="date"
    ),
    "loan_changes": _build_feed_schema(
        op="string",
        **LOAN_ID_SCHEMA,
        old_row=f"struct<{to_ddl(LOAN_IMAGE_SCHEMA)}>",
        new_row=f"struct<{to_ddl(LOAN_IMAGE_SCHEMA)}>",
    ),
    "enquiries": {
        "enquiry_id": "bigint",
        "kind": "string",
        "member_id": "bigint",
        "transaction_id": "bigint",
        "author": "string",
        "title_fragment": "string",
    },
}

SCHEMAS = {**STORED_SCHEMAS, **INPUT_SCHEMAS}

# Circulation tracking tables, empty until a job writes them. They record the requests and updates
# applied to loans and books, the previous status for each of those updates, and the loans whose
# status a streaming job set without restocking.
APPLIED_REQUESTS = "applied_requests"
APPLIED_UPDATES = "applied_updates"
STATUS_HISTORY = "status_history"
UPDATE_WATERMARKS = "loan_update_marks"
TRACKING_SCHEMAS = {
    APPLIED_REQUESTS: {"seq": "bigint"},
    APPLIED_UPDATES: {"seq": "bigint"},
    STATUS_HISTORY: {
        "seq": "bigint",
        "transaction_id": "bigint",
        "book_id": "bigint",
        "old_status": "string",
        "new_status": "string",
        "revision": "int",
    },
    UPDATE_WATERMARKS: {
        "transaction_id": "bigint",
        "last_seq": "bigint",
        "settled_status": "string",
    },
}


@dataclass(frozen=True)
class Constraints:
    """Constraints that every row of a stored table must satisfy.

    The `unique` column is compared case-insensitively and allows multiple nulls. `max_lengths` is
    measured in code points. `parents` maps each foreign key column to the table it references.
    """

    columns: Mapping[str, str]
    key: str
    max_lengths: Mapping[str, int]
    required: tuple[str, ...] = ()
    unique: str | None = None
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def dates(self) -> list[str]:
        return [name for name, data_type in self.columns.items() if data_type == "date"]

    @property
    def amounts(self) -> list[str]:
        return [
            name
            for name, data_type in self.columns.items()
            if data_type.startswith("decimal")
        ]


CONSTRAINTS = {
    "books": Constraints(
        BOOK_SCHEMA,
        key="book_id",
        max_lengths={
            "title": 25,
            "author": 25,
            "publisher": 25,
            "isbn": 25,
            "category": 25,
        },
        required=("title", "publication_year"),
        unique="isbn",
    ),
    "members": Constraints(
        MEMBER_SCHEMA,
        key="member_id",
        max_lengths={
            "first_name": 25,
            "last_name": 25,
            "email": 25,
            "phone": 25,
            "address": 50,
            "membership_type": 10,
        },
        unique="email",
    ),
    "loans": Constraints(
        LOAN_SCHEMA,
        key="transaction_id",
        max_lengths={"status": 10},
        parents={"member_id": "members", "book_id": "books"},
    ),
}

# Maps each stored table to the export it is loaded from.
IMPORT_TABLES = {
    "books": "book_imports",
    "members": "member_imports",
    "loans": "loan_imports",
}
