"""loanlens: analytics for pay-as-you-go loan books, written as Spark DataFrame jobs.

A loan book is seven tables (accounts, billings, payments, receipts, organizations,
pricing_groups, products). Every job in this package takes DataFrames (or a
:class:`~loanlens.book.LoanBook`) and returns a lazy DataFrame, so Catalyst plans the
joins, pushes filters into the Parquet scans and picks the shuffle strategy.
"""

from loanlens.book import LoanBook
from loanlens.policy import Policy

__all__ = ["LoanBook", "Policy"]
