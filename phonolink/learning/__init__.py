"""Models trained on clerical review labels or on the tables alone.

Digests only support equality comparison, so each record pair maps to one of a few hundred comparison patterns.
Spark aggregates any number of pairs into counts per pattern, a model is fitted to those counts, and Spark
applies it by joining to a lookup table with one score per pattern.
"""
