"""Column expressions composed of Spark built-in functions.

Data arguments are SQL expressions, usually just column names.
"""
