"""Language identification for web pages, based on their text, markup, URL and other pages on the same host."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.llm.batches import (
    to_list_array,
    offsets_to_segment_ids,
    broadcast_lazy_singleton,
    make_text_udf,
    iter_text_slices,
)
from phonolink.llm.words import Words
from phonolink.operators.skew import skew_safe_lookup
from phonolink.runtime import materialize, release_materialized

# Limits the size of the broadcast model, which takes 256 KiB per language.
MAX_LANGUAGES = 256

# Country-code top-level domains (TLDs) with one dominant language.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}
UNDETERMINED = "und"

_BUCKET_BITS = 16

# Each byte appears in three trigrams, so its evidence would otherwise be counted three times.
_OVERLAP = 3

# Matches non-content elements, comments, tags and HTML entities.
_BOILERPLATE_PATTERN = "(?is)" + "|".join(
    [
        *(
            rf"<{tag}\b.*?</{tag}\s*>"
            for tag in ("script", "style", "nav", "footer", "aside")
        ),
        r"<!--.*?(?:-->|$)",
        r"<[!/?a-z][^<>]*>",
        r"&#?\w+;",
    ]
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed byte trigrams for each of the ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def read_html(self, spark: SparkSession, html: Column | str) -> Column:
        """Score a page's full visible text, returning ``n_trigrams`` and per-language ``likelihoods`` that sum to 1."""
        get_log_probs = broadcast_lazy_singleton(
            spark, np.asarray, self.log_probabilities
        )

        def score_pages(pages: pa.Array) -> pa.Array:
            buckets, page_indices = _hash_trigrams(
                pc.replace_substring_regex(pages, _BOILERPLATE_PATTERN, " ")
            )
            n_trigrams = np.bincount(page_indices, minlength=len(pages))
            log_scores = np.column_stack(
                [
                    np.bincount(page_indices, row[buckets], len(pages))
                    for row in get_log_probs()
                ]
            )
            # Trigrams are highly correlated, so let the log-likelihood grow only with the square root of their count.
            # This allows the other signals to influence the result for mixed-language pages.
            log_scores = log_scores / np.maximum(np.sqrt(n_trigrams), _OVERLAP)[:, None]
            likelihoods = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
            likelihoods /= likelihoods.sum(axis=1, keepdims=True)
            page_likelihoods = to_list_array(
                likelihoods.ravel(), np.arange(len(pages) + 1) * log_scores.shape[1]
            )
            return pa.StructArray.from_arrays(
                [n_trigrams, page_likelihoods], ["n_trigrams", "likelihoods"]
            )

        return make_text_udf(score_pages, "n_trigrams long, likelihoods array<double>")(
            html
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from trigram counts grouped by ``lang``. Rows with no language or no words are ignored.

    If no usable rows remain, the model's only language is ``UNDETERMINED``.
    """
    counts_df = materialize(
        docs.selectExpr("lower(string(lang)) AS lang", "make_valid_utf8(text) AS text")
        .filter("lang <> ''")
        .mapInArrow(_count_trigrams, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        row.lang for row in counts_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the column lang names more than {MAX_LANGUAGES} languages")
    counts = counts_df.toArrow()
    matrix = np.zeros((len(languages), 1 << _BUCKET_BITS))
    release_materialized(counts_df)
    matrix[
        pc.index_in(counts["lang"], pa.array(languages)).to_numpy(),
        counts["bucket"].to_numpy(),
    ] = counts["n"]
    # Smooth with a fixed uniform weight so an unseen trigram costs the same in every language, whatever its corpus size.
    probs = (
        0.98 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        + 0.02 / matrix.shape[1]
    )
    return LanguageModel(languages, np.log(probs).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: LanguageModel, smoothing: float = 5.0, trust: float = 0.8
) -> DataFrame:
    """Predict the language of each ``page_id, url, html`` row.

    Returns ``page_id, host, language, confidence, text_language, declared_language``. The posterior is the product of
    three terms, the last two of which are estimated from the text of all pages:

    - The likelihood of the text, excluding navigation and footers.
    - The likelihood of the declared language: how often pages in each language declare it. A tag that sites leave
      at its default value therefore carries little weight.
    - The host prior: the language distribution of the host's other pages, smoothed hierarchically towards that of
      the domain, then the TLD, then the whole crawl.

    ``smoothing`` is the pseudo-count of each prior, in pages. ``trust`` is the prior probability that a language
    declaration or country-code TLD alone identifies the language, before any pages are observed.

    Null or empty pages have a null ``text_language`` and are classified from the other signals. Pages with an
    unparseable URL share the empty host. Ties go to the language that sorts first. Null and duplicate IDs are preserved.
    """
    if smoothing <= 0 or not 0 <= trust < 1:
        raise ValueError("smoothing must be positive, and trust must lie in [0, 1)")
    languages = F.lit(model.languages)
    n_languages = len(model.languages)
    features = materialize(_extract_page_features(pages, model))
    global_counts = [
        n or 0.0 for n in features.agg(_elementwise_sum("own", n_languages)).first()[0]
    ]
    global_prior = F.lit(
        [(n + 1) / (sum(global_counts) + n_languages) for n in global_counts]
    )

    df = _with_language_counts(features, n_languages)

    def smooth_counts(key: str, prior: Column) -> Column:
        """Return leave-one-out language counts for ``key``, plus ``smoothing`` pseudo-counts spread by ``prior``."""
        other_counts = F.zip_with(
            f"by_{key}", "own", lambda total, own: F.greatest(total - own, F.lit(0.0))
        )
        return F.zip_with(other_counts, prior, lambda n, prob: n + smoothing * prob)

    def boost_language(language: Column, prior: Column) -> Column:
        boosted = F.zip_with(
            languages,
            prior,
            lambda name, prob: trust * (name == language).cast("int")
            + (1 - trust) * prob,
        )
        return F.when(F.array_contains(languages, language), boosted).otherwise(prior)

    suffix_to_language = F.create_map(
        *[F.lit(code) for pair in SUFFIX_LANGUAGES.items() for code in pair]
    )
    df = df.withColumn(
        "shares",
        boost_language(F.try_element_at(suffix_to_language, "suffix"), global_prior),
    )
    for level in _DOMAIN_LEVELS:
        df = _with_normalized_shares(df, smooth_counts(level, F.col("shares")))

    declared_counts = smooth_counts(
        "declared",
        boost_language(F.col("declared"), F.lit([1 / n_languages] * n_languages)),
    )
    total_counts = F.zip_with(
        F.lit(global_counts), "own", lambda total, own: total - own + smoothing
    )
    posterior = F.zip_with(
        "shares", "likelihoods", lambda prior, likelihood: prior * likelihood
    )
    declaration_rates = F.zip_with(
        declared_counts, total_counts, lambda n, total: n / total
    )
    posterior_with_markup = F.zip_with(
        posterior, declaration_rates, lambda score, rate: score * rate
    )
    return _with_normalized_shares(
        df, F.when(F.col("declared") != "", posterior_with_markup).otherwise(posterior)
    ).select(
        "page_id",
        "host",
        _most_likely_language(languages, "shares").alias("language"),
        F.array_max("shares").alias("confidence"),
        F.when(
            F.col("n_trigrams") > 0, _most_likely_language(languages, "likelihoods")
        ).alias("text_language"),
        F.nullif("declared", F.lit("")).alias("declared_language"),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of each byte trigram whose middle byte is inside a word."""
    words = Words.between_punctuation(texts)
    data = np.frombuffer(words.data, np.uint8)[: words.byte_bounds[-1]].astype(
        np.uint32
    )
    in_word = data[1:-1] != ord(" ")
    buckets = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(
        0x9E3779B1
    ) >> 32 - _BUCKET_BITS
    return buckets[in_word], offsets_to_segment_ids(words.byte_bounds)[1:-1][in_word]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(1 << _BUCKET_BITS, np.int64)
            for _, texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                counts += np.bincount(_hash_trigrams(texts)[0], minlength=len(counts))
            buckets = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )


def _extract_page_features(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract per-page features. ``own`` is the page's contribution to the language counts, zero if it has no text."""
    declarations = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    ]
    host = F.rtrim(
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1)),
        F.lit("."),
    )
    return pages.select(
        "page_id",
        host.alias("host"),
        F.lower(F.coalesce(*declarations, F.lit(""))).alias("declared"),
        model.read_html(pages.sparkSession, "html").alias("read"),
    ).selectExpr(
        "page_id",
        "host",
        r"substring_index(host, '.', IF(host RLIKE '\\.(ac|co|com|edu|gov|net|org)\\.[a-z]{2}$', -3, -2)) AS domain",
        "substring_index(host, '.', -1) AS suffix",
        "declared",
        "read.*",
        "transform(read.likelihoods, share -> IF(read.n_trigrams > 0, share, 0D)) AS own",
    )


def _with_language_counts(features: DataFrame, n_languages: int) -> DataFrame:
    """Add the aggregated language counts ``by_host``, ``by_domain``, ``by_suffix`` and ``by_declared``.

    Domain and suffix counts are rolled up from the host counts and joined back to them, so pages are shuffled only once.
    """
    host_counts = materialize(
        features.groupBy(*_DOMAIN_LEVELS).agg(
            _elementwise_sum("own", n_languages).alias("by_host")
        )
    )
    counts = host_counts
    for level in ("domain", "suffix"):
        level_counts = host_counts.groupBy(level).agg(
            _elementwise_sum("by_host", n_languages).alias(f"by_{level}")
        )
        counts = skew_safe_lookup(counts, level_counts, [level]).drop(level)
    # Safe to broadcast: a declared language has at most three letters, so there are fewer than 20,000 distinct values.
    declared_counts = features.groupBy("declared").agg(
        _elementwise_sum("own", n_languages).alias("by_declared")
    )
    return skew_safe_lookup(features, counts, ["host"]).join(
        F.broadcast(declared_counts), "declared"
    )


def _elementwise_sum(column: str, size: int) -> Column:
    return F.array(*[F.sum(F.col(column)[i]) for i in range(size)])


def _with_normalized_shares(df: DataFrame, weights: Column) -> DataFrame:
    """Set the ``shares`` column to ``weights``, normalized to sum to 1."""
    with_total = df.withColumn("shares", weights).withColumn(
        "total", F.expr("aggregate(shares, 0D, (a, b) -> a + b)")
    )
    return with_total.withColumn(
        "shares", F.expr("transform(shares, share -> share / total)")
    )


def _most_likely_language(languages: Column, probs_col: str) -> Column:
    return F.element_at(
        languages, F.array_position(probs_col, F.array_max(probs_col)).cast("int")
    )
