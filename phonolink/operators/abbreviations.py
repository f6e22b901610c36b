"""Dictionary encoding of long, repeated strings, such as digests, to reduce shuffle size.

Frequent values are replaced by two-byte dictionary codes and all others pass through, so the encoding is lossless.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import cell
from phonolink.operators.skew import probe_sample
from phonolink.runtime import materialize

# Caps the dictionary at 4 MB, with room for every Latin-letter phonetic code several times over.
MAX_DICTIONARY_SIZE = 1 << 15
MIN_TEXT_BYTES = 16
MAX_TEXT_BYTES = 128


def build_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a ``_text, _number`` dictionary of the most frequent long strings in a sample of ``columns``."""
    values = probe_sample(df).select(
        F.explode(F.array(*map(cell, columns))).alias("_text")
    )
    counts = (
        values.filter(F.octet_length("_text").between(MIN_TEXT_BYTES, MAX_TEXT_BYTES))
        .groupBy("_text")
        .count()
    )
    top_values = (
        counts.orderBy(F.desc("count"))
        .limit(MAX_DICTIONARY_SIZE)
        .agg(F.collect_list("_text").alias("texts"))
    )
    indexed = top_values.selectExpr("posexplode(texts) AS (place, _text)")
    return materialize(indexed.selectExpr("_text", "smallint(place) AS _number"))


def dictionary_encode(
    df: DataFrame, columns: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Replace values of ``columns`` found in ``dictionary`` with null, and store their codes in the ``_numbers`` array."""
    code_columns = [f"_number_{index}" for index in range(len(columns))]
    for name, code_column in zip(columns, code_columns):
        joined = df.join(
            F.broadcast(dictionary.toDF("_text", code_column)),
            cell(name) == F.col("_text"),
            "left",
        )
        df = joined.withColumn(name, F.when(F.isnull(code_column), cell(name))).drop(
            "_text"
        )
    return df.withColumn("_numbers", F.array(*code_columns)).drop(*code_columns)


def dictionary_decode(
    df: DataFrame, columns: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Restore the values replaced by ``dictionary_encode``."""
    for index, name in enumerate(columns):
        joined = df.join(
            F.broadcast(dictionary.toDF("_text", "_number")),
            F.expr(f"_numbers[{index}] = _number"),
            "left",
        )
        df = joined.withColumn(name, F.coalesce("_text", cell(name))).drop(
            "_text", "_number"
        )
    return df.drop("_numbers")
