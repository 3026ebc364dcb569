"""Generate a small library dataset covering the edge cases that the schemas allow.

All data is synthetic, including names, emails, phone numbers and malformed values. Values come from
small pools so that ties and collisions are common, and each entity type has one hot key.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from carrel.sources.schemas import SCHEMAS

BOOK_IDS = [7, 0, -3, 2**40, -(2**62), 2**62, *range(10, 40)]
MEMBER_IDS = [5, 0, -1, 2**35, 2**62 + 1, 2**62 + 2, *range(100, 130)]
LOAN_IDS = [-(2**50), -2, 0, *range(1, 900, 2), 2**45]

CATEGORIES = ["Law", "Law", "Law", "law", "Law ", "Art", "Études", "𝔸", "￮", "", None]
TYPES = ["Student", "Student", "Student", "Staff", "student", "", None]
STATUSES = (
    ["Returned"] * 4
    + ["Pending", "Overdue"] * 2
    + ["returned", "Overdue ", "Lost", None]
)
AUTHORS = [
    "Various Hands",
    "VARIOUS HANDS",
    "various hands ",
    "Émile",
    "émile",
    "",
    None,
]
TITLES = [
    "Atlas",
    "The ATLAS of É",
    "100% atl_as",
    "a\\b",
    "𝔸tlas",
    "",
    "An atlas of atlases",
]
FRAGMENTS = [
    "atlas",
    "ATLAS OF",
    "%",
    "_",
    "\\",
    "é",
    "",
    " ",
    "𝔸",
    "atlas of atlases",
    None,
]
AMOUNTS = [
    Decimal(text) for text in ("0", "0", "5", "10", "0.01", "-5", "70", "9999.99")
] + [None]
DAYS = [
    *(date(2025, 7, 1) + timedelta(days) for days in (-15, -2, -1, 0, 1, 30)),
    *(date(2023, 7, 1) + timedelta(days) for days in (-14, -1, 0, 1)),
    *(date(2018, 1, 1) + timedelta(days) for days in (-1, 0, 1)),
    *(date(2024, 12, 31), date(2025, 1, 1), date(2024, 2, 29)),
    *(date(1500, 3, 1), date(9999, 12, 31)),
    None,
    None,
]
BAD_DATES = [
    "2023-02-29",
    "2024-1-5",
    "2024-01-05\n",
    " 2024-01-05",
    "1998",
    "",
    "２０２４-01-05",
]
GOOD_AMOUNTS = [
    "12.50",
    "7",
    "-2.675",
    "0.005",
    "9999.994",
    "-9999.99",
    "0" * 20 + "31.5",
    None,
]
BAD_AMOUNTS = [
    "9999.995",
    "-10000",
    "9" * 60,
    "1e3",
    "12.50\n",
    ".5",
    "5.",
    "+5",
    "",
    "NaN",
    "٣",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate shuffled edge-case records for every table."""
    generator = _RecordGenerator(seed)
    tables = {
        "books": [generator.book(book_id) for book_id in BOOK_IDS],
        "members": [generator.member(member_id) for member_id in MEMBER_IDS],
        "loans": [generator.loan(loan_id) for loan_id in LOAN_IDS],
        "book_imports": generator.export(
            120, lambda: generator.book(generator.new_id(BOOK_IDS))
        ),
        "member_imports": generator.export(
            120, lambda: generator.member(generator.new_id(MEMBER_IDS))
        ),
        "loan_imports": generator.export(
            300, lambda: generator.loan(generator.new_id(LOAN_IDS))
        ),
        "member_applications": generator.feed(
            150, lambda: generator.member(generator.new_id(MEMBER_IDS))
        ),
        "circulation": generator.redelivered(generator.feed(400, generator.call)),
        "loan_updates": generator.feed(300, generator.update),
        "loan_changes": generator.redelivered(generator.feed(300, generator.change)),
        "enquiries": [
            {"enquiry_id": enquiry_id} | generator.enquiry()
            for enquiry_id in range(-5, 120)
        ],
    }
    archived_loans = [generator.loan(generator.choice(range(40))) for _ in range(50)]
    tables["loan_archive"] = generator.redelivered(
        archived_loans + generator.sample(tables["loans"], 20)
    )
    for records in tables.values():
        generator.shuffle(records)
    return tables


def make_minimal_tables() -> dict[str, list[dict]]:
    """Generate records containing only their key and other required columns."""
    required_columns = {"title", "publication_year", "batch_id", "op"}
    tables = {}
    for name, records in make_edge_case_tables(seed=0).items():
        selected_columns = required_columns | {next(iter(SCHEMAS[name]))}
        selected_columns |= {"transaction_id"} if name == "loan_changes" else set()
        tables[name] = [
            {key: row[key] for key in selected_columns & row.keys()} for row in records
        ]
    return tables


class _RecordGenerator(random.Random):
    def named_id(self, ids: list[int]) -> int | None:
        """Sample a foreign key, returning the hot key about a third of the time.

        The key is sometimes null or unknown, and is never one of the last three ids.
        """
        return self.choices(
            [ids[0], self.choice(ids[:-3]), None, 999_999], [33, 57, 5, 5]
        )[0]

    def new_id(self, ids: list[int]) -> int | None:
        return self.choices(
            [self.randrange(5000, 5080), self.choice(ids), None], [65, 30, 5]
        )[0]

    def contact(self, template: str) -> str | None:
        value = template.format(self.randrange(120))
        return self.choices(
            [value, value.upper(), "", "shared", None], [60, 15, 3, 7, 15]
        )[0]

    def book(self, book_id: int | None) -> dict:
        is_hot_key = book_id == BOOK_IDS[0]
        year = self.choice([1999, 2000, 2010, 2011])
        return {
            "book_id": book_id,
            "title": self.choice(TITLES),
            "author": self.choice(AUTHORS),
            "publication_year": self.choice([date(year, 1, 1), date(year, 12, 31)]),
            "isbn": self.contact("é-{}"),
            "category": "Law" if is_hot_key else self.choice(CATEGORIES),
            "total_copies": self.choice([None, 0, 1, 3, 5]),
            "available_copies": (
                -2 if is_hot_key else self.choice([None, -1, 0, 1, 2, 9])
            ),
            "price": self.choice(AMOUNTS),
        }

    def member(self, member_id: int | None) -> dict:
        return {
            "member_id": member_id,
            "first_name": self.choice(["Ada", "Ada", "O'Neil", "𝔸" * 25, None]),
            "last_name": self.choice(["Lind", "", None]),
            "email": self.contact("ü{}@example.test"),
            "phone": self.contact("00{}"),
            "address": self.choice(["1 Long\nLane", "x" * 50, None]),
            "membership_date": self.choice(DAYS),
            "membership_type": self.choice(TYPES),
        }

    def image(self) -> dict:
        dates = {name: self.choice(DAYS) for name in ("issue_date", "due_date")}
        return dates | {
            "return_date": self.choice([None, self.choice(DAYS), self.choice(DAYS)]),
            "fine_amount": self.choice(AMOUNTS),
            "status": self.choice(STATUSES),
        }

    def parties(self) -> dict:
        return {
            "member_id": self.named_id(MEMBER_IDS),
            "book_id": self.named_id(BOOK_IDS),
        }

    def loan(self, loan_id: int | None) -> dict:
        return {"transaction_id": loan_id} | self.parties() | self.image()

    def call(self) -> dict:
        kind = self.choices(["issue", "return", "ISSUE", None], [52, 42, 3, 3])[0]
        return {"kind": kind} | self.parties()

    def update(self) -> dict:
        return {
            "transaction_id": self.named_id(LOAN_IDS[:120]),
            "new_status": self.choice(STATUSES),
            "new_return_date": self.choice(DAYS),
        }

    def change(self) -> dict:
        row_images = {
            name: self.choices([self.image(), None], [9, 1])[0]
            for name in ("old", "new")
        }
        return self.parties() | {
            "op": self.choices(["update", "insert", "delete", "UPDATE"], [6, 2, 2, 1])[
                0
            ],
            "transaction_id": self.named_id(LOAN_IDS[:80]) or 4,
            "old_row": row_images["old"],
            "new_row": row_images["new"],
        }

    def enquiry(self) -> dict:
        kinds = ["search", "fine", "history", "peers", None]
        return {
            "kind": self.choices(kinds, [60, 25, 8, 5, 2])[0],
            "member_id": self.choice([*MEMBER_IDS, None, 999_999]),
            "transaction_id": self.named_id(LOAN_IDS),
            "author": self.choice(AUTHORS),
            "title_fragment": self.choice(FRAGMENTS),
        }

    def feed(self, num_records: int, make_record) -> list[dict]:
        """Generate events whose sequence numbers overlap across feeds.

        Event times include values on and just after half-hour boundaries.
        """
        start = datetime(2025, 6, 1, tzinfo=UTC)
        records = []
        for number in self.sample(range(-100, 500), num_records):
            offset = timedelta(
                minutes=10 * self.randrange(300), microseconds=self.randrange(2)
            )
            event_time = self.choices([start + offset, None], [19, 1])[0]
            records.append({"seq": number**5, "event_time": event_time} | make_record())
        return records

    def redelivered(self, records: list[dict]) -> list[dict]:
        return records + self.choices(records, k=len(records) // 5)

    def export(self, num_records: int, make_record) -> list[dict]:
        return [
            {"row_no": index * 3 - 9, "batch_id": self.randrange(-5, num_records // 2)}
            | {
                column: self.exported(column, value)
                for column, value in make_record().items()
            }
            for index in range(num_records)
        ]

    def exported(self, column: str, value):
        should_corrupt = self.random() < 0.03
        if column in ("price", "fine_amount"):
            return self.choice(BAD_AMOUNTS if self.random() < 0.1 else GOOD_AMOUNTS)
        if isinstance(value, date):
            return (
                self.choice([*BAD_DATES, None]) if should_corrupt else value.isoformat()
            )
        if isinstance(value, str) and should_corrupt:
            return self.choice([None, value + " ", "𝔸" * 26, "y" * 51])
        return value
