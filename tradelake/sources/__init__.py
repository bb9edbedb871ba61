"""Reading and writing: raw CSV files, stored layers, catalog tables and daily drops."""
