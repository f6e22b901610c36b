"""Generate decoy rows, which hide how many records an owner holds and which codes are real."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phonolink.functions.cells import (
    cell,
    is_decoy,
    is_usable,
    sql_string_literal,
    quoted,
)
from phonolink.functions.digests import digest, seeded_random_sql
from phonolink.model import DECOY_ID
from phonolink.operators.records import as_strings, get_attribute_columns
from phonolink.runtime import materialize, num_tasks_for_rows

# A decoy code is one of these letters followed by three of these digits, giving 5,400 possible codes.
DECOY_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXY"
DECOY_DIGITS = "012345"

FREQUENCY_BUCKETS = 4096


def validate_noise(noise: int) -> None:
    """Raise ``ValueError`` unless ``noise``, the number of decoys per 100 records, is an integer from 0 to 100."""
    if isinstance(noise, bool) or not isinstance(noise, int) or not 0 <= noise <= 100:
        raise ValueError(f"noise must be a whole number from 0 to 100, not {noise!r}")


def resolve_seed(seed: str | None) -> str:
    """Return the given seed, or generate a random one. Owners must not share a seed, or their decoys would match."""
    return secrets.token_hex(16) if seed is None else str(seed)


def decoy_count(n_records: Column, noise: Column) -> Column:
    """Compute ``floor(n_records * noise / 100)`` in integer arithmetic, so 100 records at noise 29 give exactly 29."""
    return F.call_function("div", n_records * noise, F.lit(100))


def noise_budget(df: DataFrame, id_col: str, levels: Sequence[int]) -> DataFrame:
    """Return the input, usable, decoy and published row counts for each noise level."""
    for noise in levels:
        validate_noise(noise)
    usable = is_usable(get_attribute_columns(df, id_col), id_col)
    return (
        as_strings(df)
        .agg(F.count("*").alias("n_input"), F.count_if(usable).alias("n_records"))
        .select(F.explode(F.lit(list(levels))).alias("noise"), "n_input", "n_records")
        .withColumn("n_decoys", decoy_count(F.col("n_records"), F.col("noise")))
        .withColumn("n_published", F.col("n_records") + F.col("n_decoys"))
    )


def _generate_decoy_numbers(
    spark: SparkSession, start: int, n_decoys: int
) -> DataFrame:
    return spark.range(
        start, start + n_decoys, numPartitions=num_tasks_for_rows(spark, n_decoys)
    ).toDF("decoy_no")


def decoy_code_sql(random_sql: str) -> str:
    """Return SQL that maps a random integer to a decoy code.

    The letter and the digits are independent because 25 and 216 are coprime.
    """
    letter = (
        f"substr('{DECOY_LETTERS}', int({random_sql} % {len(DECOY_LETTERS)}) + 1, 1)"
    )
    digits = f"conv(string({random_sql} % {len(DECOY_DIGITS) ** 3}), 10, {len(DECOY_DIGITS)})"
    return f"concat({letter}, lpad({digits}, 3, '0'))"


def _random_cell_sql(seed: str, column: str) -> str:
    return seeded_random_sql(seed, "decoy_no", sql_string_literal(column))


def decoy_codes(
    spark: SparkSession,
    n_decoys: int,
    columns: Sequence[str],
    seed: str,
    start: int = 0,
) -> DataFrame:
    """Generate ``n_decoys`` rows, numbered by ``decoy_no``, with an independent random code in each of ``columns``."""
    code_exprs = [
        f"{decoy_code_sql(_random_cell_sql(seed, name))} AS {quoted(name)}"
        for name in columns
    ]
    return _generate_decoy_numbers(spark, start, n_decoys).selectExpr(
        "decoy_no", *code_exprs
    )


def make_decoys(
    records: DataFrame,
    id_col: str,
    noise: int,
    seed: str | None = None,
    n_records: int | None = None,
) -> DataFrame:
    """Generate decoys for a table of usable records, each with ``decoy_no``, the reserved ID and plaintext codes.

    Pass ``n_records`` to avoid counting ``records``.
    """
    validate_noise(noise)
    n_decoys = (records.count() if n_records is None else n_records) * noise // 100
    attributes = get_attribute_columns(records, id_col)
    codes = decoy_codes(records.sparkSession, n_decoys, attributes, resolve_seed(seed))
    return codes.select(
        "decoy_no", F.lit(DECOY_ID).alias(id_col), *map(cell, attributes)
    )


def add_decoys(df: DataFrame, decoys: DataFrame) -> DataFrame:
    """Append ``decoys`` to ``df``, using the columns of ``df``. Duplicates are kept."""
    return df.union(decoys.select(*map(cell, df.columns)))


def top_up_decoys(
    published: DataFrame,
    id_col: str,
    noise: int,
    seed: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Add enough decoys to a published table to reach ``noise``, flagging them with ``is_new``.

    Numbering continues after the existing decoys, so reusing a seed still generates new rows. If the
    table has keyed digests, pass the same ``secret``.
    """
    validate_noise(noise)
    n_rows, n_decoys = published.agg(F.count("*"), F.count_if(is_decoy(id_col))).first()
    n_missing = max(0, (n_rows - n_decoys) * noise // 100 - n_decoys)
    attributes = get_attribute_columns(published, id_col)
    codes = decoy_codes(
        published.sparkSession,
        n_missing,
        attributes,
        resolve_seed(seed),
        start=n_decoys,
    )
    new_decoys = codes.select(
        F.lit(DECOY_ID).alias(id_col),
        *[digest(cell(name), secret).alias(name) for name in attributes],
        F.lit(True).alias("is_new"),
    )
    return add_decoys(
        published.select(
            cell(id_col), *map(cell, attributes), F.lit(False).alias("is_new")
        ),
        new_decoys,
    )


def make_lifelike_decoys(
    codes: DataFrame,
    id_col: str,
    noise: int,
    seed: str | None = None,
    n_records: int | None = None,
) -> DataFrame:
    """Like ``make_decoys``, but sample each attribute from its frequency distribution in ``codes``.

    ``codes`` holds the phonetic codes of the usable records. Uses inverse CDF sampling: each code gets a
    cumulative range as wide as its frequency, and each cell takes the code whose range contains a random
    integer below the record count. Ranges are exploded into the buckets they overlap, which turns the range
    join into an equi-join with evenly distributed keys.
    """
    validate_noise(noise)
    seed = resolve_seed(seed)
    attributes = get_attribute_columns(codes, id_col)
    n_records = codes.count() if n_records is None else n_records
    bucket_width = n_records // FREQUENCY_BUCKETS + 1
    code_ranges = materialize(_code_cumulative_ranges(codes, attributes, bucket_width))

    draw_exprs = [
        f"{_random_cell_sql(seed, name)} % {max(n_records, 1)} AS draw_{i}"
        for i, name in enumerate(attributes)
    ]
    decoys = _generate_decoy_numbers(
        codes.sparkSession, 0, n_records * noise // 100
    ).selectExpr("decoy_no", *draw_exprs)
    for position in range(len(attributes)):
        range_alias = f"code_{position}"
        draw_col = f"draw_{position}"
        join_condition = f"""{range_alias}.place = {position} AND {range_alias}.bucket = {draw_col} div {bucket_width}
            AND {draw_col} >= {range_alias}.low AND {draw_col} <= {range_alias}.high"""
        decoys = decoys.join(
            code_ranges.alias(range_alias), F.expr(join_condition), "left"
        )
    sampled_cols = [
        F.col(f"code_{position}.code").alias(name)
        for position, name in enumerate(attributes)
    ]
    return decoys.select("decoy_no", F.lit(DECOY_ID).alias(id_col), *sampled_cols)


def _code_cumulative_ranges(
    codes: DataFrame, attributes: Sequence[str], bucket_width: int
) -> DataFrame:
    """Return each code's cumulative frequency range, with one row per bucket that it overlaps.

    The window runs over one row per code, regardless of the number of records.
    """
    cells = codes.select(
        F.posexplode(F.array(*map(cell, attributes))).alias("place", "code")
    )
    running_total = F.sum("count").over(Window.partitionBy("place").orderBy("code"))
    return (
        cells.groupBy("place", "code")
        .count()
        .withColumns({"low": running_total - F.col("count"), "high": running_total - 1})
        .withColumn(
            "bucket",
            F.expr(
                f"explode(sequence(low div {bucket_width}, high div {bucket_width}))"
            ),
        )
    )
