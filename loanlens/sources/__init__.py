"""Reading and storing the loan book: typed Parquet tables, delimited text exports."""
