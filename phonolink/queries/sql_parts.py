"""DuckDB SQL fragments shared by the query modules."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from phonolink.model import ATTRIBUTES

# Soundex digit for each letter from A to Z; 0 means the letter has no digit.
_SOUNDEX_DIGIT_MAP = "01230120022455012623010202"

ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)


def expand_template(
    template: str | Callable[[str], str],
    separator: str = ", ",
    names: Sequence[str] = ATTRIBUTES,
) -> str:
    """Render the template once per name and join the results; in a string template, ``@`` is the name placeholder."""
    return separator.join(
        template(name) if callable(template) else template.replace("@", name)
        for name in names
    )


def upper(text: str) -> str:
    """Build an expression that uppercases only the ASCII letters in ``text``."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def code(text: str) -> str:
    """Build the Soundex expression for ``text`` from string functions; null or empty input yields null."""
    without_hw = f"{text}[1] || regexp_replace({text}[2:], '[HWhw]', '', 'g')"
    letters = f"upper(regexp_replace({without_hw}, '[^A-Za-z]', 'A', 'g'))"
    digits = f"translate({letters}, '{ascii_uppercase}', '{_SOUNDEX_DIGIT_MAP}')"
    collapsed = rf"regexp_replace({digits}, '(1)+|(2)+|(3)+|(4)+|(5)+|(6)+', '\1\2\3\4\5\6', 'g')"
    return f"CASE WHEN {text} <> '' THEN {upper(f'{text}[1]')} || rpad(replace({collapsed}[2:], '0', ''), 3, '0') END"


def is_valid_id(column: str = "ncid") -> str:
    """Build a predicate that checks the ID is not null, empty or the reserved decoy ID."""
    return f"coalesce({column}, '') NOT IN ('', 'Fake Index')"


def is_usable(names: Sequence[str] = ATTRIBUTES) -> str:
    """Build a predicate that checks the row has a valid ID and a value for each given attribute."""
    return (
        f"({is_valid_id()} AND "
        + expand_template("coalesce(@, '') <> ''", " AND ", names)
        + ")"
    )


def digests(names: Sequence[str] = ATTRIBUTES) -> str:
    """Build a select list with the SHA-256 digest of each attribute's Soundex code, aliased to the attribute name."""
    return expand_template(f"sha256({code('@')}) AS @", names=names)


def hmac(text: str, secret: str) -> str:
    """Build the HMAC-SHA-256 expression for ``text``; the secret must be at most 64 bytes."""
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in secret.encode().ljust(64, b"\0")).hex()
        for pad in (0x36, 0x5C)
    )
    return f"sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || encode({text}))))"


def decoy_code(seed: str, column: str) -> str:
    """Build an expression for a column's pseudorandom decoy code, derived from the seed and ``decoy_no``."""
    hash_value = f"('0x' || sha256('{seed}:' || decoy_no || ':{column}')[:15])::BIGINT"
    return f"chr(65 + ({hash_value} % 25)::INT) || {hash_value} % 216 // 36 || {hash_value} % 36 // 6 || {hash_value} % 6"


def decoy_digests(seed: str, names: Sequence[str] = ATTRIBUTES) -> str:
    """Build a select list with the attribute digests of the decoy identified by ``decoy_no``."""
    return expand_template(
        lambda name: f"sha256({decoy_code(seed, name)}) AS {name}", names=names
    )


def decoy_numbers(table: str, noise_percent: int) -> str:
    """Build a subquery that generates ``decoy_no`` values for ``noise_percent`` percent of the table's row count."""
    return f"(SELECT unnest(range(count(*) * {noise_percent} // 100)) AS decoy_no FROM {table})"


def is_digest(text: str) -> str:
    """Build a predicate that checks ``text`` is formatted as a lowercase hex SHA-256 digest."""
    return f"regexp_full_match({text}, '[0-9a-f]{{64}}')"


def n_agree(left_alias: str, right_alias: str) -> str:
    """Build an expression that counts the matching attributes of two Soundex-coded rows."""
    return (
        "("
        + expand_template(f"({left_alias}.@ = {right_alias}.@ IS TRUE)::INT", " + ")
        + ")"
    )


def cells(table: str, id_columns: str = "") -> str:
    """Build a subquery that unpivots the attributes into ``attribute, value`` rows, preceded by ``id_columns``."""
    return (
        "("
        + expand_template(
            f"SELECT {id_columns}{', ' * bool(id_columns)}'@' AS attribute, @ AS value FROM {table}",
            " UNION ALL ",
        )
        + ")"
    )


def near_pairs(left_table: str, right_table: str) -> str:
    """Build a subquery for the pairs of Soundex-coded rows that match on at least five attributes."""
    first_mismatch = (
        "CASE " + expand_template("WHEN x.@ = y.@ IS NOT TRUE THEN '@'", " ") + " END"
    )

    def build_join_excluding(excluded_attribute: str) -> str:
        join_condition = expand_template(
            "x.@ = y.@",
            " AND ",
            [name for name in ATTRIBUTES if name != excluded_attribute],
        )
        return f"""
            SELECT x.row_no AS a_row_no, y.row_no AS b_row_no, {n_agree("x", "y")} AS n_agree, {first_mismatch} AS odd_attribute
            FROM {left_table} x JOIN {right_table} y ON {join_condition}"""

    return f"({expand_template(build_join_excluding, ' UNION ')})"


def project(column: str) -> str:
    """Build an expression that normalizes a project name to lowercase, or yields null if the name is invalid."""
    return rf"CASE WHEN regexp_full_match({column}, '[^./\\][^/\\]*') THEN lower({column}) END"


# Both owners' rows (persons), their Soundex codes (coded), and each owner's usable coded rows (a, b).
PERSONS_CTE = f"""
    persons AS (SELECT 'a' AS owner_code, * FROM persons_a UNION ALL SELECT 'b', * FROM persons_b),
    coded AS MATERIALIZED (
        SELECT owner_code, row_no, ncid, {expand_template(f"{code('@')} AS @")}, {is_usable()} AS usable FROM persons),
    a AS (SELECT * FROM coded WHERE owner_code = 'a' AND usable),
    b AS (SELECT * FROM coded WHERE owner_code = 'b' AND usable)"""

# Owner c's usable rows.
PUBLISHED_CTE = f"c AS (SELECT * FROM encoded_c WHERE {is_usable()})"

# Links for the demo project used by the queries.
PROJECT_LINKS_CTE = (
    "links AS (SELECT * FROM link_results WHERE lower(project_name) = 'demo')"
)

# Deduplicated change events with a valid ID (changes), and the latest change per record (latest).
CHANGES_CTE = f"""
    changes AS (
        SELECT DISTINCT *, change_kind <> 'delete' AND {is_usable()} AS is_record FROM person_changes WHERE {is_valid_id()}),
    latest AS (
        SELECT * FROM changes
        QUALIFY row_number() OVER (PARTITION BY owner_code, ncid ORDER BY changed_at DESC, change_id DESC) = 1)"""

# Reviews whose records both exist, with a nullable match flag per attribute. Must follow PERSONS_CTE.
REVIEWS_CTE = f"""
    reviews AS (
        SELECT r.*, {expand_template("x.@ = y.@ AS @")}, {n_agree("x", "y")} AS n_agree
        FROM pair_reviews r
        JOIN coded x ON x.owner_code = 'a' AND x.row_no = r.a_row_no
        JOIN coded y ON y.owner_code = 'b' AND y.row_no = r.b_row_no)"""

# The latest upload of each CSV file with its header (files), and its rows parsed into field lists (records).
FILES_CTE = """
    current_uploads AS (
        SELECT file_name, max(upload_id) AS upload_id FROM uploads WHERE file_name ILIKE '%.csv' GROUP BY ALL),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS place
        FROM upload_lines WHERE replace(line_text, ' ', '') <> ''),
    split AS (
        SELECT *, [
            IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(
                IF(place = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) || ',',
                '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM numbered),
    files AS (
        SELECT u.*, coalesce(s.fields, []) AS header
        FROM current_uploads u LEFT JOIN split s ON s.upload_id = u.upload_id AND s.place = 1),
    records AS (SELECT * FROM files JOIN split USING (upload_id) WHERE place > 1)"""


def field(header_name: str) -> str:
    """Build an expression that looks up a field of a ``records`` row by header name; empty values yield null."""
    return f"nullif(fields[list_position(header, {header_name})], '')"
