"""Pure-Python reference implementations for brute-force checks, plus small test helpers."""

import csv
import hashlib
import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from phonolink.model import ATTRIBUTES, DECOY_ID
from phonolink.runtime import create_local_table
from phonolink.sources.tables import SCHEMAS

JOB_FAILURE_ERRORS = (Py4JJavaError, PySparkException)

# Letter groups that map to Soundex digits 1 to 6.
_SOUNDEX_GROUPS = ("BFPV", "CGJKQSXZ", "DT", "L", "MN", "R")
_SOUNDEX_DIGIT_BY_LETTER = {
    letter: str(digit)
    for digit, group in enumerate(_SOUNDEX_GROUPS, start=1)
    for letter in group
}


def upper(text):
    return "".join(
        character.upper() if "a" <= character <= "z" else character
        for character in text
    )


def code(text):
    if not text:
        return text
    first, *rest = upper(text)
    raw_digits = [
        _SOUNDEX_DIGIT_BY_LETTER.get(character)
        for character in [first, *(c for c in rest if c not in "HW")]
    ]
    digits = [
        digit
        for previous, digit in zip(raw_digits, raw_digits[1:])
        if digit and digit != previous
    ]
    return (first + "".join(digits) + "000")[:4]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def encode_attributes(row):
    return tuple(code(row[name]) or None for name in ATTRIBUTES)


def digests(row):
    return tuple(map(sha, encode_attributes(row)))


def compare_codes(left, right):
    """Return per-attribute agreement flags for two tuples of phonetic codes. Nulls never match."""
    return tuple(x is not None and x == y for x, y in zip(left, right))


def has_real_id(row):
    return row["ncid"] not in (None, "", DECOY_ID)


def is_usable(row):
    return has_real_id(row) and all(row[name] for name in ATTRIBUTES)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_person_tables(data_dir):
    return [read_rows(data_dir, table) for table in ("persons_a", "persons_b")]


def read_usable_codes(data_dir, table):
    """Return the phonetic codes of a table's usable rows, keyed by row number."""
    return {
        row["row_no"]: encode_attributes(row)
        for row in read_rows(data_dir, table)
        if is_usable(row)
    }


def greedy_assignment(left, right):
    candidates = [
        (-sum(compare_codes(x, y)), a, b)
        for a, x in left.items()
        for b, y in right.items()
    ]
    accepted_pairs, assigned_rows = Counter(), set()
    for negated_score, a, b in sorted(
        candidate for candidate in candidates if candidate[0] <= -5
    ):
        if not assigned_rows & {("a", a), ("b", b)}:
            assigned_rows |= {("a", a), ("b", b)}
            accepted_pairs[a, b, -negated_score] = 1
    return accepted_pairs


def area_under_roc(labeled_scores):
    """Compute ROC AUC from ``(score, label)`` pairs by comparing every positive score with every negative one."""
    positives, negatives = (
        Counter(score for score, label in labeled_scores if label == target)
        for target in (True, False)
    )
    u_statistic = sum(
        m * n * ((p > q) + (p == q) / 2)
        for p, m in positives.items()
        for q, n in negatives.items()
    )
    return u_statistic / (positives.total() * negatives.total())


def collect_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def create_table_df(spark, name, rows):
    """Create a DataFrame from tuples, using the schema of the named standard table."""
    return create_local_table(spark, rows, SCHEMAS[name])


def create_persons_df(spark, records):
    """Create a persons DataFrame with one row per string of six space-separated values."""
    return create_table_df(
        spark,
        "persons_a",
        [(n, f"id{n}", *text.split()) for n, text in enumerate(records)],
    )


def with_failing_column(df, column):
    """Replace ``column`` with an expression that fails any job that evaluates it."""
    return df.withColumn(
        column, F.raise_error("stopped").cast(df.schema[column].dataType)
    )


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def read_csv_parts(folder):
    """Yield the records of each CSV part file in a folder, parsed with Python's ``csv`` module."""
    for part in sorted(Path(folder).glob("part-*.csv")):
        with open(part, newline="") as file:
            yield list(csv.reader(file))


def read_part_lines(folder):
    """Return the lines of each CSV part file in a folder, ordered by file name."""
    return [
        part.read_text().splitlines() for part in sorted(Path(folder).glob("part-*"))
    ]
