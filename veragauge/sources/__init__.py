"""Reading and storing tables: Parquet folders, CSV files, the catalog and SQL databases."""
