"""A nine-row raw table with one of each defect, small enough to check by hand."""

from tradelake.schema import RAW_SCHEMA

# Made-up records for the tests: one exact duplicate, padded and upper-cased
# names, a negative value, a unit suffix, a future year, nulls and a null year.
TINY_ROWS = [
    ("1", "India", 2020, "Textiles", 100.0, "10", 5.0, "South", "A"),
    ("1", "India", 2020, "Textiles", 100.0, "10", 5.0, "South", "A"),
    ("2", "  INDIA ", 2020, " Textiles ", -300.0, "30 units", None, "South", "B"),
    ("3", "USA", 2021, "Machinery", 500.0, None, -2.0, "North", "C"),
    ("4", "south korea", 2021, "Machinery", None, "20", 4.0, "East", "D"),
    ("5", None, 2022, None, 200.0, "40", 1.0, None, None),
    ("6", "guinea-bissau", 2030, "Machinery", 400.0, "50 units", 3.0, "West", "E"),
    ("7", "USA", 2021, "Machinery", 600.0, "60", None, "North", "C"),
    ("8", "India", None, "Textiles", 0.0, "-5", 2.0, "South", "A"),
]


def tiny(spark):
    return spark.createDataFrame(TINY_ROWS, RAW_SCHEMA)
