"""tablekit: DataFrame and Column functions for cleaning, profiling, feature
preparation, text counts, calendars, list/map/JSON columns, matrix tables and
binary classification, all expressed with Spark SQL and MLlib.

Table operators take and return DataFrames, so they compose with
``df.transform``; column operators take and return Columns.
"""

__version__ = "0.1.0"
