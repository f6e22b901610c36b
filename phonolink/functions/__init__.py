"""Column expressions built only from Spark's built-in functions, so they run entirely in the JVM.

Long expressions are built as SQL strings, which takes one Py4J call instead of hundreds.
"""
