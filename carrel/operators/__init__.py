"""The library's business logic, implemented as DataFrame transformations."""
