"""Built-in Spark expressions for field parsing, date keys and exact measures.

The helpers take and return Spark SQL strings. They produce the same query plans as the Column API,
but a wide projection costs one Py4J call per column instead of several hundred. User input is
never interpolated into these expressions: it is bound as a literal or joined as data.
"""
