"""Column expressions built only from Spark's built-in functions.

They stay inside whole-stage code generation; none of them is a Python UDF.
"""
