"""Cleaning, auditing, change history and matching for raw well registry records."""
