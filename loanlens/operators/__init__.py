"""Loan-book operators: lazy DataFrame jobs grouped by subject."""
