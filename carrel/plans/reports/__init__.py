"""Read-only reports on books, members, loans and their history."""
