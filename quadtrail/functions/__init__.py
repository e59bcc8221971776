"""Column expressions for text cleaning, date parsing and academic terms.

Each function takes a column name and returns a native Spark expression; none uses a Python UDF.
"""
