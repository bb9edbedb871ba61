"""tradelake: a Spark-native medallion pipeline for raw export trade records.

Raw CSV drops are loaded into a bronze layer with lineage columns, profiled for
quality defects, cleaned into a silver layer (duplicates dropped, quantities
parsed, sign errors repaired, gaps imputed, text normalised) and aggregated into
a gold layer per country, year and product category.  Dashboard and KPI queries
read gold.  Every step is a lazy DataFrame transformation built from Spark's
built-in expressions, so Catalyst plans it and Tungsten executes it.
"""

__version__ = "0.1.0"
