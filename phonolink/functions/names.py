"""Validation and sanitization of user-supplied project and file names, which are used in paths."""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from phonolink.functions.text import normalize_nfkd

# A project name must be non-empty, must not start with a dot and must not contain a path separator.
_PROJECT_NAME_PATTERN = r"[^./\\][^/\\]*"

# Names that every file system stores unchanged and without collisions.
_PORTABLE_NAME_PATTERN = r"[a-z0-9][a-z0-9._ -]{0,99}"

# The only accepted file extension, matched case-insensitively.
CSV_GLOB = "*.[cC][sS][vV]"
_CSV_NAME_PATTERN = r"(?s).*\.[cC][sS][vV]"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def normalize_project_name(name: Column) -> Column:
    """Return the lowercased project name, or null if the name is invalid."""
    return F.when(_full_match(name, _PROJECT_NAME_PATTERN), F.lower(name))


def project_label(name: Column) -> Column:
    """Return the lowercased name, valid or not, used to group links in reports. Null becomes an empty string."""
    return F.coalesce(F.lower(name), F.lit(""))


def check_project(name: str | None) -> str:
    """Validate and lowercase a project name. Raises ``ValueError`` if the name is invalid."""
    if name is None or not re.fullmatch(_PROJECT_NAME_PATTERN, name):
        raise ValueError(
            f"project name {name!r} is empty, starts with a dot or holds a path separator"
        )
    return name.lower()


def safe_folder_name(name: Column) -> Column:
    """Return a filesystem-safe folder name: the name itself if it is portable, otherwise its hash."""
    return F.when(_full_match(name, _PORTABLE_NAME_PATTERN), name).otherwise(
        F.concat(F.lit("~"), F.sha2(name, 256))
    )


def folder_name(name: str) -> str:
    """Driver-side equivalent of ``safe_folder_name`` for a Python string."""
    return (
        name
        if re.fullmatch(_PORTABLE_NAME_PATTERN, name)
        else "~" + hashlib.sha256(name.encode()).hexdigest()
    )


def has_csv_extension(file_name: Column) -> Column:
    """Return true if the file name ends in ``.csv``, ignoring case."""
    return _full_match(file_name, _CSV_NAME_PATTERN)


def is_csv_name(file_name: str) -> bool:
    """Driver-side equivalent of ``has_csv_extension`` for a Python string."""
    return re.fullmatch(_CSV_NAME_PATTERN, file_name) is not None


def sanitize_file_name(file_name: Column) -> Column:
    """Reduce an uploaded file's name to ASCII letters, digits, ``_``, ``.`` and ``-``, with no path separators."""
    name = F.regexp_replace(normalize_nfkd(file_name), r"[^\x00-\x7f]", "")
    name = F.regexp_replace(name, r"[/\s\x1c-\x1f]+", "_")
    name = F.regexp_replace(name, r"[^A-Za-z0-9_.-]", "")
    return F.btrim(name, F.lit("._"))
