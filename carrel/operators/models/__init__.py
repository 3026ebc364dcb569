"""Models trained on the loan history."""
