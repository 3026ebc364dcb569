"""Lending policy constants: categorical values stored in the tables and job defaults."""

from datetime import date

# Loan statuses. These are matched exactly and may be inconsistent with a loan's dates.
PENDING = "Pending"
OVERDUE = "Overdue"
RETURNED = "Returned"

# Desk call types.
ISSUE = "issue"
RETURN = "return"

# Loan terms, and the retention period for returned loans in the live table.
LOAN_DAYS = 14
FINE_PER_DAY = 5
RETENTION_YEARS = 2

# Publication eras, oldest first, and the inclusive year bounds of the middle era.
ERAS = ("Classic", "Standard", "Modern")
ERA_BOUNDS = (2000, 2010)

# Maximum number of member-book pairs in the candidates report.
MAX_LISTED_CANDIDATES = 50

# Jobs never read the system clock, so reruns are deterministic. These are the defaults for the run
# date, the start of recorded history, and the term that the models predict.
RUN_DATE = date(2025, 7, 1)
HISTORY_START = date(2018, 1, 1)
TERM_START = date(2025, 1, 1)
TERM_END = date(2025, 5, 31)
