"""Sketches and other compact summaries that provide key statistics without shuffling or exchanging records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonolink.functions.cells import cell, is_present, is_usable, quoted
from phonolink.model import ATTRIBUTES
from phonolink.operators.encoding import phonetic_codes
from phonolink.operators.key_counts import all_masks, mask_label, mask_to_attributes
from phonolink.operators.records import unpivot_attributes, union_owners
from phonolink.operators.skew import skew_safe_lookup
from phonolink.runtime import create_local_table

# Theta sketches keep the 2^n smallest key hashes, so they are exact up to that many keys and order-independent.
# The standard error is 0.8% for the 63 key sketches (128 KB each) and 0.4% for an owner's sketch (512 KB).
KEY_SKETCH_BITS = 14
OWNER_SKETCH_BITS = 16

# A frequent-items sketch with this many counters has an error below 0.1% of the cell count.
TRACKED_VALUES = 5_000

# Sketches are merged in two stages, so that no task receives one from every task of a large scan.
MERGE_FAN_IN = 256

# Bloom filter sizing for 64-bit words. These settings give a false positive rate of about 0.2%.
KEYS_PER_WORD = 3
BITS_PER_KEY = 6


def _build_partial_sketches(
    rows: DataFrame, *aggregates: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run the first merge stage: compute ``aggregates`` over every ``MERGE_FAN_IN`` partitions of ``rows``."""
    with_merge_group = rows.withColumn(
        "_merge_group", F.expr(f"spark_partition_id() div {MERGE_FAN_IN}")
    )
    return with_merge_group.groupBy("_merge_group", *by).agg(*map(F.expr, aggregates))


def estimate_distinct_keys(
    records: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Estimate the distinct key count of each attribute combination, in one pass that shuffles only sketches."""
    codes = phonetic_codes(records.filter(is_usable(attributes)), attributes)
    hash_exprs = {
        f"part_{position}": f"xxhash64({position}, {quoted(name)})"
        for position, name in enumerate(attributes)
    }
    key_exprs = {
        f"key_{mask}": " ^ ".join(mask_to_attributes(mask, list(hash_exprs)))
        for mask in all_masks(len(attributes))
    }
    sketches_sql = ", ".join(
        f"theta_sketch_agg({key}, {KEY_SKETCH_BITS})" for key in key_exprs
    )
    hashed = codes.selectExpr(
        *[f"{expr} AS {name}" for name, expr in hash_exprs.items()]
    )
    keyed = hashed.selectExpr(
        *[f"{expr} AS {name}" for name, expr in key_exprs.items()]
    )
    default_row = create_local_table(
        records.sparkSession,
        [(0, [None] * len(key_exprs))],
        "n long, sketches array<binary>",
    )
    return (
        _build_partial_sketches(
            keyed, "count(*) AS n", f"array({sketches_sql}) AS sketches"
        )
        .select(default_row.columns)
        .union(default_row)
        .selectExpr("n", "posexplode(sketches) AS (place, sketch)")
        .groupBy(mask_label("place + 1", attributes).alias("link_on"))
        .agg(
            F.sum("n").alias("n_records"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", KEY_SKETCH_BITS)).alias(
                "n_keys"
            ),
        )
    )


def build_key_sketch(
    encoded: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Build a theta sketch of an encoded table's usable keys, as one row of bounded size that contains no IDs."""
    key = F.when(is_usable(attributes), F.xxhash64(*map(cell, attributes)))
    partial_sketches = _build_partial_sketches(
        encoded.select(key.alias("key")),
        f"theta_sketch_agg(key, {OWNER_SKETCH_BITS}) AS part",
    )
    return partial_sketches.agg(
        F.theta_union_agg("part", OWNER_SKETCH_BITS).alias("sketch")
    )


def estimate_overlaps(
    sketches: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Estimate the size of the key union and intersection for each pair of owners.

    ``sketches`` holds one ``build_key_sketch`` row per ``owner_code``.
    """

    def get_owner_sketch(owner: str) -> Column:
        return F.max(F.when(F.col("owner_code") == owner, F.col("sketch")))

    def estimate_pair_overlap(owner_1: str, owner_2: str) -> Column:
        union_size = F.theta_sketch_estimate(
            F.theta_union(
                get_owner_sketch(owner_1), get_owner_sketch(owner_2), OWNER_SKETCH_BITS
            )
        )
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(get_owner_sketch(owner_1), get_owner_sketch(owner_2))
        )
        return F.struct(
            F.lit(owner_1).alias("owner_1"),
            F.lit(owner_2).alias("owner_2"),
            union_size.alias("n_either"),
            F.least(intersection_size, union_size).alias("n_shared"),
        )

    return sketches.agg(
        F.array(*[estimate_pair_overlap(*pair) for pair in pairs]).alias("overlaps")
    ).select(F.inline("overlaps"))


def estimate_frequent_values(
    published: DataFrame, min_share: float, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return each attribute's values whose estimated count is at least ``min_share`` of its non-empty cells."""
    cells = unpivot_attributes(published, attributes).filter(is_present("value"))
    sketch_sql = f"approx_top_k_accumulate(value, {TRACKED_VALUES}) AS part"
    return (
        _build_partial_sketches(cells, sketch_sql, "count(*) AS n", by=["attribute"])
        .groupBy("attribute")
        .agg(
            F.expr(f"approx_top_k_combine(part, {TRACKED_VALUES}) AS sketch"),
            F.sum("n").alias("n_cells"),
        )
        .withColumn(
            "top", F.expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")
        )
        .select("attribute", F.inline("top").alias("digest", "n_estimate"), "n_cells")
        .filter(F.col("n_estimate") >= F.col("n_cells") * min_share)
    )


def compute_candidate_quantiles(
    left: DataFrame,
    right: DataFrame,
    percentiles: Sequence[int],
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Compute percentiles of the number of right-side candidates per left record when linking on one attribute.

    The percentiles come from a histogram of candidate counts. It is exact and small: n records produce
    fewer than sqrt(2n) distinct counts.
    """
    codes = phonetic_codes(
        union_owners({"a": left, "b": right}).filter(is_usable(attributes)), attributes
    )
    histogram = (
        unpivot_attributes(codes, attributes, keep=["owner_code"])
        .groupBy("attribute", "value")
        .agg(
            F.expr("count_if(owner_code = 'a') AS n"),
            F.expr("count_if(owner_code = 'b') AS load"),
        )
        .filter("n > 0")
        .groupBy("attribute", "load")
        .agg(F.sum("n").alias("n"))
    )
    cumulative_window = Window.partitionBy("attribute").orderBy("load")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        histogram.withColumns(
            {
                "n_at_most": F.sum("n").over(cumulative_window),
                "n_records": F.sum("n").over(total_window),
            }
        )
        .withColumn("percentile_no", F.explode(F.lit(list(percentiles))))
        .filter("n_at_most * 100 >= n_records * percentile_no")
        .groupBy("attribute", "percentile_no")
        .agg(F.min("load").alias("n_candidates"), F.max("n_records").alias("n_records"))
    )


def _bloom_word_index(n_words: int) -> Column:
    return F.pmod(F.xxhash64("signature"), F.lit(n_words)).alias("word_no")


def _bloom_bit_mask() -> Column:
    """Return a key's bit mask within its word. A shift uses only the low six bits of the shift amount."""
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(xxhash64('bits', signature), {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    ]
    return F.expr(" | ".join(bit_exprs))


def build_bloom_filter(signature_df: DataFrame) -> DataFrame:
    """Build a Bloom filter of the signatures as a table of ``word_no, bits, n_words``.

    Each key sets bits in a single word, so the filter is built with a group-by, probed with a join, and
    never has to fit on one machine. Empty words are not stored, so duplicate keys only make it sparser.
    """
    n_words = signature_df.count() // KEYS_PER_WORD + 1
    words = signature_df.groupBy(_bloom_word_index(n_words)).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )
    return words.withColumn("n_words", F.lit(n_words).cast("long"))


def apply_bloom_filter(signature_df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the rows whose signature may be in ``bloom_filter``: all true matches and very few false positives."""
    first_row = bloom_filter.select("n_words").first()
    probes = signature_df.select(
        "*",
        _bloom_word_index(first_row.n_words if first_row else 1),
        _bloom_bit_mask().alias("wanted"),
    )
    return (
        skew_safe_lookup(probes, bloom_filter, ["word_no"])
        .filter("bits & wanted = wanted")
        .select(*signature_df.columns)
    )
