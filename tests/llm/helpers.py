"""Helpers for building small document DataFrames. All text is synthetic, generated from random syllables."""

import random

from phonolink.runtime import create_local_table

_SYLLABLES = "ba ke li mo nu ra se ti vo zu ña ßö é th or in".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_key row size digest score words leaks secrets ids start length position group component".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text, positions, prefix="edit"):
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    extra_cols = [
        f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "odd.name")
    ]
    return (
        create_local_table(spark, rows, "doc_id long, text string")
        .selectExpr("*", *extra_cols)
        .repartition(3, "doc_id")
    )


def edge_case_rows(first_id=1000):
    """Return rows covering null, empty, blank and very long texts, null IDs, a duplicate row and a reused ID."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "two words",
        "nul\0byte 😀 İK",
        generate_text("long", 150_000),
        "ab " * 30_000,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 20, generate_text("twice", 90))
    shared_id = first_id + 21
    rows += [
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text("one", 90)),
        (shared_id, generate_text("other", 90)),
    ]
    return [*rows, (None, generate_text("nameless", 90)), (None, None)]


def sort_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
