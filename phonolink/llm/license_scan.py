"""License notice detection with a positional inverted index of rare words, using only built-in Spark expressions."""

import json
import math
import re
import string
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from phonolink.llm.corpus import select_keyed_texts
from phonolink.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate

# Limits the broadcast index to a few megabytes.
MAX_TEMPLATE_WORDS = 200_000

# List the characters explicitly: the JVM matches them with one table lookup, four times as fast as range checks.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_POSTINGS_SCHEMA = "word string, template int, offset int, share double, size int"
_TEMPLATES_SCHEMA = (
    "template int, label string, min_vote double, key_phrases array<string>, "
    "terms array<struct<word: string, share: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
    slack: int = 3,
) -> DataFrame:
    """Return the license names mentioned and the license notices found in each row.

    A word is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. ``n_base`` counts
    occurrences of ``BASE_PHRASES``, ``first_word`` and ``last_word`` are the zero-based start positions of the first
    and last occurrence (null if there are none), and ``base_labels`` lists their labels.

    Words are weighted by inverse document frequency (IDF) over ``docs``. A template matches when at least
    ``min_score`` of its weight occurs within ``slack`` words of the expected positions and all its key phrases are
    present. Only its rarest words are indexed, but enough of them to guarantee no false negatives. ``notices`` lists
    ``label, score, start`` for each template's best match, ordered by label. Ties go to the earliest match.

    Null texts have no words. Null and duplicate IDs are preserved. Only candidate passages are shuffled, not full texts.
    """
    if not 0 < min_score <= 1 or slack < 0:
        raise ValueError("min_score must lie in (0, 1], and slack must not be negative")
    if (
        sum(len(_tokenize(template.text)) for template in templates)
        > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"the templates have over {MAX_TEMPLATE_WORDS} words; scan for them in several sets"
        )
    # ``lower`` is cheaper than ``translate`` but also changes non-ASCII letters, so use it only for pure ASCII text.
    translated = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.octet_length("text") == F.length("text"), F.lower("text")
    ).otherwise(translated)
    tokenized = select_keyed_texts(docs).select(
        "row_key",
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    postings, template_rows = _build_index(
        templates, _compute_idf(tokenized, templates), min_score
    )

    alignments = _find_candidate_alignments(tokenized, postings, slack)
    templates_df = F.broadcast(
        _create_literal_df(docs.sparkSession, template_rows, _TEMPLATES_SCHEMA)
    )
    matches = _verified(alignments.join(templates_df, "template", "left"), slack)
    best_match = F.max(
        F.when(
            F.col("score") >= min_score,
            F.struct("score", (-F.col("start")).alias("negated_start")),
        )
    )
    notice = F.expr(
        "IF(best IS NULL, NULL, struct(label, best.score, greatest(-best.negated_start, 0) AS start))"
    )
    return (
        matches.groupBy("facts", "template", "label")
        .agg(best_match.alias("best"), F.sum("n_rows").alias("n_rows"))
        .groupBy("facts")
        .agg(
            F.sort_array(F.collect_list(notice)).alias("notices"),
            F.sum("n_rows").alias("n_rows"),
        )
        .select(
            "facts.row_key.doc_id",
            "facts.*",
            "notices",
            F.explode(F.sequence(F.lit(1), "n_rows")),
        )
        .drop("row_key", "col")
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _word_array_literal(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def _compute_idf(
    tokenized: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Return the IDF of each template word, counting the templates themselves as documents."""
    doc_freqs = Counter(
        word for template in templates for word in set(_tokenize(template.text))
    )
    # Append an empty-string sentinel so the same aggregation also counts the documents.
    matched_words = F.array_append(
        F.array_intersect("words", _word_array_literal(list(doc_freqs))), ""
    )
    doc_freqs.update(
        dict(
            tokenized.select(F.explode(matched_words).alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
    )
    n_documents = doc_freqs.pop("", 0) + len(templates)
    return {
        word: math.log(1 + n_documents / count) for word, count in doc_freqs.items()
    }


def _build_index(
    templates: Sequence[LicenseTemplate], idf: dict[str, float], min_score: float
) -> tuple[list, list]:
    """Return the postings for each template's rarest words and the template metadata needed for verification.

    A match can miss at most ``1 - min_score`` of the weight, so the indexed weight above that is its ``min_vote``.
    """
    postings, template_rows = [], []
    for template_id, template in enumerate(templates):
        words, indexed_weight = _tokenize(template.text), 0.0
        total_idf = sum(idf[word] for word in words)
        for offset in sorted(range(len(words)), key=lambda offset: -idf[words[offset]]):
            if indexed_weight < 1 - 0.6 * min_score:
                postings.append(
                    (
                        words[offset],
                        template_id,
                        offset,
                        idf[words[offset]] / total_idf,
                        len(words),
                    )
                )
                indexed_weight += idf[words[offset]] / total_idf
        phrases = [
            f" {' '.join(_tokenize(phrase))} " for phrase in template.key_phrases
        ]
        terms = [{"word": word, "share": idf[word] / total_idf} for word in words]
        template_rows.append(
            (
                template_id,
                template.label,
                indexed_weight - (1 - min_score) - 1e-6,
                phrases,
                terms,
            )
        )
    return postings, template_rows


def _extract_document_metadata(tokenized: DataFrame) -> DataFrame:
    """Return ``words`` and a ``facts`` struct holding all of a row's output fields except ``notices``."""

    def build_phrase_predicate(phrase: str) -> str:
        return " AND ".join(
            f"get(words, at + {offset}) = '{word}'"
            for offset, word in enumerate(phrase.split())
        )

    when_clauses = [
        f"WHEN {build_phrase_predicate(phrase)} THEN '{label}'"
        for phrase, label in BASE_PHRASES.items()
    ]
    labelled_positions = f"transform(words, (word, at) -> struct(bigint(at) AS at, CASE {' '.join(when_clauses)} END AS label))"
    may_contain_phrase = F.arrays_overlap(
        "words", _word_array_literal([phrase.split()[-1] for phrase in BASE_PHRASES])
    )
    occurrences = F.when(
        may_contain_phrase,
        F.expr(f"filter({labelled_positions}, place -> place.label IS NOT NULL)"),
    )
    metadata = F.struct(
        "row_key",
        F.expr("bigint(size(words)) AS n_words"),
        F.expr("bigint(size(places)) AS n_base"),
        F.expr("array_min(places.at) AS first_word"),
        F.expr("array_max(places.at) AS last_word"),
        F.expr("sort_array(array_distinct(places.label)) AS base_labels"),
    )
    return tokenized.withColumn("places", occurrences.otherwise(F.array())).select(
        "words", metadata.alias("facts")
    )


def _find_candidate_alignments(
    tokenized: DataFrame, postings: Sequence[tuple], slack: int
) -> DataFrame:
    """Return one row per template ``start`` implied by the postings, with its ``vote`` and the ``passage`` there.

    Each document also gets a sentinel row with a null template, which carries its ``facts`` and records the number of
    identical input rows in ``n_rows``.
    """
    postings_df = _create_literal_df(tokenized.sparkSession, postings, _POSTINGS_SCHEMA)
    rare_words = sorted({word for word, *_ in postings})
    lookup_words = F.when(
        F.arrays_overlap("words", _word_array_literal(rare_words)),
        F.array_append("words", ""),
    )
    passage_start = f"greatest(start - {slack}, 0)"
    slack_window = (
        Window.partitionBy("facts", "template")
        .orderBy("start")
        .rangeBetween(-slack, slack)
    )
    return (
        _extract_document_metadata(tokenized)
        .select(
            "*",
            F.posexplode(lookup_words.otherwise(F.array(F.lit("")))).alias(
                "position", "word"
            ),
        )
        .join(F.broadcast(postings_df), "word", "left")
        .filter("template IS NOT NULL OR word = ''")
        .withColumn("start", F.col("position") - F.col("offset"))
        .withColumn(
            "passage",
            F.expr(
                f"array_join(slice(words, {passage_start} + 1, start + size + {slack} - {passage_start}), ' ')"
            ),
        )
        .groupBy("facts", "template", "start", "passage")
        .agg(F.sum("share").alias("vote"), F.expr("count_if(word = '') AS n_rows"))
        .repartition("facts")
        .withColumn("vote", F.sum("vote").over(slack_window))
    )


def _verified(alignments: DataFrame, slack: int) -> DataFrame:
    """Add a ``score`` column, which is null unless the alignment reaches ``min_vote`` and contains all key phrases."""
    expected_pos = f"least(start, {slack}) + offset"
    nearby_words = f"slice(words, greatest({expected_pos} - {slack}, 0) + 1, greatest(least({expected_pos}, {slack}) + {slack} + 1, 0))"
    matched_weights = f"transform(terms, (term, offset) -> IF(array_contains({nearby_words}, term.word), term.share, 0D))"
    has_phrases = (
        "forall(key_phrases, phrase -> contains(concat(' ', passage, ' '), phrase))"
    )
    score = (
        f"round(aggregate({matched_weights}, 0D, (total, share) -> total + share), 6)"
    )
    return alignments.withColumn("words", F.split("passage", " ")).withColumn(
        "score", F.expr(f"IF(vote >= min_vote AND {has_phrases}, {score}, NULL)")
    )
