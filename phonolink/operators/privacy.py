"""Audits of the information a published file leaks, and two ways to reduce that leakage.

Unkeyed digests are only pseudonyms: the Soundex code space is small enough for a dictionary attack.
"""

from collections.abc import Sequence
from itertools import product
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, has_real_id, is_decoy, is_present
from phonolink.functions.digests import digest, row_fingerprint
from phonolink.functions.phonetic import CODE_LENGTH, phonetic_code
from phonolink.model import ATTRIBUTES, ID, ROW_NO
from phonolink.operators.decoys import DECOY_DIGITS, DECOY_LETTERS
from phonolink.operators.encoding import sign_usable, expand_signature_to_digests
from phonolink.operators.lanes import aggregate_key_counts
from phonolink.operators.ordering import with_rank
from phonolink.operators.records import unpivot_attributes
from phonolink.operators.skew import skew_safe_lookup, probe_sample
from phonolink.runtime import create_local_table

# Search space of a dictionary attack: one of these initials followed by three of these digits.
GUESSABLE_INITIALS = ascii_uppercase + digits
SOUNDEX_DIGITS = "0123456"

# Soundex uses zeros only as padding, so no real code has a zero before a nonzero digit.
IMPOSSIBLE_CODE = r"\A.[0-9]*0[1-9]"


def build_digest_lookup(
    spark: SparkSession, initials: str, code_digits: str
) -> DataFrame:
    """Build a ``code, digest`` lookup of every initial plus three digits. Its fixed size is safe to broadcast."""
    codes = [
        ("".join(characters),)
        for characters in product(initials, *[code_digits] * (CODE_LENGTH - 1))
    ]
    return create_local_table(spark, codes, "code string").withColumn(
        "digest", digest(F.col("code"))
    )


def with_tokens(encoded_df: DataFrame, secret: str, id_col: str = ID) -> DataFrame:
    """Add ``is_decoy`` and ``token``, a keyed hash of the unique row number, to publish in place of the ID."""
    if not secret:
        raise ValueError("tokens need a secret that is not empty")
    token = digest(F.concat(F.lit("row:"), F.col(ROW_NO).cast("string")), secret)
    return encoded_df.withColumns({"is_decoy": is_decoy(id_col), "token": token})


def unmask_links(
    links: DataFrame, token_map: DataFrame, token_col: str, id_col: str = ID
) -> DataFrame:
    """Replace the owner's tokens in a linkage result by row number and ID. Links to decoys go."""
    real_tokens = token_map.filter(has_real_id(id_col)).select(
        F.col("token").alias(token_col), ROW_NO, cell(id_col)
    )
    return skew_safe_lookup(links, real_tokens, [token_col]).drop(token_col)


def with_id_counts(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each usable record's row number, ID, signature and ``n_ids``, the distinct ID count of that signature."""
    signed_df = sign_usable(records, columns).select(ROW_NO, ID, "signature")
    return skew_safe_lookup(
        signed_df,
        signed_df.groupBy("signature").agg(F.count_distinct(ID).alias("n_ids")),
        ["signature"],
    )


def anonymity_set_sizes(
    records: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute the distribution of anonymity set sizes when the first ``n_attributes`` are disclosed."""
    anonymity_sets = (
        sign_usable(records, attributes)
        .groupBy("signature")
        .count()
        .withColumn(
            "n_attributes", F.explode(F.sequence(F.lit(1), F.lit(len(attributes))))
        )
        .groupBy(
            "n_attributes", F.left("signature", F.col("n_attributes") * CODE_LENGTH)
        )
        .agg(F.sum("count").alias("set_size"))
    )
    size_counts = anonymity_sets.groupBy("n_attributes", "set_size").agg(
        F.count("*").alias("n_sets"), F.sum("set_size").alias("n_records")
    )
    # n rows form fewer than sqrt(2n) distinct set sizes, which bounds this window.
    cumulative_window = Window.partitionBy("n_attributes").orderBy("set_size")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return size_counts.withColumn(
        "share_at_most",
        F.sum("n_records").over(cumulative_window)
        / F.sum("n_records").over(total_window),
    )


def _record_and_decoy_counts() -> list[Column]:
    return [
        F.count_if(~F.col("is_decoy")).alias("n_records"),
        F.count_if("is_decoy").alias("n_decoys"),
    ]


def digest_reversal_audit(
    published_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return each distinct published digest with the ``code`` that a dictionary attack recovers, if any."""
    digest_counts = (
        unpivot_attributes(
            published_df.withColumn("is_decoy", is_decoy()),
            attributes,
            keep=["is_decoy"],
        )
        .filter(is_present("value"))
        .groupBy("attribute", F.col("value").alias("digest"))
        .agg(*_record_and_decoy_counts())
    )
    digest_lookup = F.broadcast(
        build_digest_lookup(
            published_df.sparkSession, GUESSABLE_INITIALS, SOUNDEX_DIGITS
        )
    )
    return digest_counts.join(digest_lookup, "digest", "left").select(
        "attribute", "digest", "code", "n_records", "n_decoys"
    )


def decoy_exposure_audit(
    published_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Count records and decoys by ``n_telling``, the number of attributes with a code Soundex never produces."""
    spark = published_df.sparkSession
    impossible_codes = build_digest_lookup(spark, DECOY_LETTERS, DECOY_DIGITS).filter(
        F.col("code").rlike(IMPOSSIBLE_CODE)
    )
    flagged_df = published_df.withColumns(
        {"is_decoy": is_decoy(), "n_telling": F.lit(0)}
    )
    for name in attributes:
        flagged_df = (
            flagged_df.join(
                F.broadcast(impossible_codes.toDF("_code", name)), name, "left"
            )
            .withColumn(
                "n_telling", F.col("n_telling") + F.col("_code").isNotNull().cast("int")
            )
            .drop("_code")
        )
    placeholder_rows = create_local_table(
        spark,
        [(n, None) for n in range(len(attributes) + 1)],
        "n_telling int, is_decoy boolean",
    )
    counts = (
        flagged_df.select("n_telling", "is_decoy")
        .union(placeholder_rows)
        .groupBy("n_telling")
        .agg(*_record_and_decoy_counts())
    )
    return counts.withColumn(
        "decoy_share",
        F.try_divide("n_decoys", F.sum("n_decoys").over(Window.partitionBy())),
    )


def frequency_exposure_audit(
    published_df: DataFrame, known_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Simulate a frequency attack: match published digests to a partner's codes by rank and flag correct guesses.

    A secret does not prevent this attack, since keyed hashing preserves frequencies.
    """

    def count_frequencies(
        df: DataFrame, value: Column, is_published: bool
    ) -> DataFrame:
        unpivoted_df = unpivot_attributes(df, attributes).filter(is_present("value"))
        return (
            unpivoted_df.groupBy("attribute", value.alias("value"))
            .count()
            .withColumn("is_published", F.lit(is_published))
        )

    counts = count_frequencies(published_df, F.col("value"), True).union(
        count_frequencies(known_df, phonetic_code("value"), False)
    )
    ranked = with_rank(
        counts,
        ["attribute", "is_published"],
        [F.desc("count"), "value"],
        "frequency_rank",
    )
    matched_by_rank = ranked.groupBy("attribute", "frequency_rank").agg(
        F.expr("max(value) FILTER (WHERE is_published) AS digest"),
        F.expr("max(count) FILTER (WHERE is_published) AS n_published"),
        F.expr("max(value) FILTER (WHERE NOT is_published) AS guessed_code"),
        F.expr("max(count) FILTER (WHERE NOT is_published) AS n_known"),
    )
    return matched_by_rank.dropna().withColumn(
        "is_right", F.col("digest") == digest(F.col("guessed_code"))
    )


def decoy_link_cost(
    records: DataFrame, published_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Count the false links caused by a published file's decoys when linking on the first ``n_attributes``."""
    prefix_lengths = range(1, len(attributes) + 1)
    count_cols = ["n_own", "n_real", "n_decoys"]
    prefix_keys = F.array(
        *[row_fingerprint(attributes[:n]) for n in prefix_lengths]
    ).alias("keys")
    decoy_flag = is_decoy().cast("long")

    def build_keyed_counts(plaintext_df: DataFrame, encoded_df: DataFrame) -> DataFrame:
        """Union both sides' keys and counts. All keys but the shortest share one lane: the first two attributes."""
        own_counts = expand_signature_to_digests(
            sign_usable(plaintext_df, attributes).groupBy("signature").count(),
            attributes,
        )
        combined_df = own_counts.select(
            prefix_keys,
            F.col("count").alias("n_own"),
            *_zero_columns("n_real", "n_decoys")
        ).union(
            encoded_df.filter(is_present(ID, *attributes)).select(
                prefix_keys, F.lit(0), 1 - decoy_flag, decoy_flag
            )
        )
        return combined_df.selectExpr(
            "*", "0 AS _lane_no", "xxhash64(slice(keys, 1, 2)) AS _lane"
        )

    sample_df = build_keyed_counts(probe_sample(records), probe_sample(published_df))
    key = F.expr("keys[key_no - 1]")
    key_counts = aggregate_key_counts(
        build_keyed_counts(records, published_df),
        sample_df,
        [prefix_lengths],
        [key],
        count_cols,
        loose=[1],
    )
    all_lengths = create_local_table(
        records.sparkSession, [(n,) for n in prefix_lengths], "n_attributes int"
    )
    return (
        all_lengths.select("*", *_zero_columns(*count_cols, "count"))
        .union(key_counts)
        .groupBy("n_attributes")
        .agg(
            F.expr("sum(count * n_own * (n_real + n_decoys)) AS n_pairs"),
            F.expr("sum(count * n_own * n_decoys) AS n_decoy_pairs"),
            F.expr("sum(IF(n_real + n_decoys > 0, count * n_own, 0)) AS n_linked"),
            F.expr(
                "sum(IF(n_real = 0 AND n_decoys > 0, count * n_own, 0)) AS n_only_decoys"
            ),
        )
    )


def _zero_columns(*names: str) -> list[Column]:
    return [F.lit(0).cast("long").alias(name) for name in names]
