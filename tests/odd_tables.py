"""Small test tables with as many edge cases as possible. All data, including the malformed text, is synthetic.

Each attribute has low cardinality, so duplicates, near matches, competing candidates and match chains are common.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from phonolink.model import ATTRIBUTES, DECOY_ID
from tests import plain

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

ATTRIBUTE_VALUES = (
    ["Smith", "SMYTH", "Lee", "Muñoz", "Muñoz", "O'Brien"],
    ["John", "jon", "Lee", "Émile", "Emile"],
    ["Lee", "John", "X"],
    ["Main St", "123 Main St", '"Oak", unit \\2'],
    ["Cary", "CARY", " Cary", "Apex"],
    ["42", "47", "39"],
)
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "two\nlines",
    "cr\r",
    "\t",
    "----",
    "****",
    "😀 ﬁ",
    "a\0b",
    "李",
    "#",
    '""',
]
EDGE_CASE_IDS = [
    None,
    "",
    DECOY_ID,
    "fake index",
    "007",
    "7",
    "NA",
    " 7 ",
    'x,"y"\n',
    "a\0b",
    "a\0c",
    "😀",
    "ｚ",
]
PROJECTS = [
    *[
        "Demo",
        "demo",
        "DEMO",
        "Demo",
        "007",
        "7",
        "Été",
        "a b ",
        " ",
        "_x",
        "50%=[*]:{?}",
        "x" * 300,
        "null",
    ],
    *["~refused", "two\nlines", None, "", ".hidden", "../x", "a\\b"],
]
PARTNER_CODES = ["a", "a", "b", "b", "c", "", None]
PERSON_HEADER = ["NCID", *ATTRIBUTES]

_RECORD_FIELDS = [(name, pa.string()) for name in ("ncid", *ATTRIBUTES)]
_TIMESTAMP = pa.timestamp("us", "UTC")
_LONG, _TEXT = pa.int64(), pa.string()
_SOURCE_FILE = pa.struct([("file_name", _TEXT), ("column_names", pa.list_(_TEXT))])
TABLE_FIELDS = {
    "persons_a": {"row_no": _LONG, **dict(_RECORD_FIELDS)},
    "persons_b": {"row_no": _LONG, **dict(_RECORD_FIELDS)},
    "encoded_c": {"row_no": _LONG, **dict(_RECORD_FIELDS)},
    "link_results": dict(
        project_name=_TEXT,
        ncid=_TEXT,
        partner_code=_TEXT,
        partner_ncid=_TEXT,
        linked_at=_TIMESTAMP,
    ),
    "person_changes": dict(
        change_id=_LONG,
        owner_code=_TEXT,
        change_kind=_TEXT,
        **dict(_RECORD_FIELDS),
        changed_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
    ),
    "pair_reviews": dict(
        review_id=_LONG, a_row_no=_LONG, b_row_no=_LONG, is_match=pa.bool_()
    ),
    "uploads": dict(upload_id=_LONG, file_name=_TEXT, uploaded_at=_TIMESTAMP),
    "upload_lines": dict(upload_id=_LONG, line_no=_LONG, line_text=_TEXT),
    "encode_requests": dict(
        request_id=_LONG,
        noise=_TEXT,
        matching_field=_TEXT,
        source_file=_SOURCE_FILE,
        requested_at=_TIMESTAMP,
    ),
    "recover_requests": dict(
        request_id=_LONG, project_name=_TEXT, requested_at=_TIMESTAMP
    ),
    "part": dict(
        p_partkey=_LONG, p_name=_TEXT, p_brand=_TEXT, p_type=_TEXT, p_size=pa.int32()
    ),
}


def _generate_record(rng, n_ids=120):
    ncid = (
        rng.choice(EDGE_CASE_IDS) if rng.random() < 0.15 else f"N{rng.randrange(n_ids)}"
    )
    return (
        ncid,
        *[
            rng.choice(EDGE_CASE_CELLS if rng.random() < 0.05 else values)
            for values in ATTRIBUTE_VALUES
        ],
    )


def _generate_persons(rng, shared_records, n):
    records = [
        rng.choice(shared_records) if rng.random() < 0.5 else _generate_record(rng)
        for _ in range(n)
    ]
    row_numbers = [*rng.sample(range(-20, 2 * n), n - 1), 2**62 + 1]
    return [(row_no, *record) for row_no, record in zip(row_numbers, records)]


def _generate_encoded_rows(rng, shared_records):
    def hash_or_corrupt(code):
        if not code:
            return code
        digest = plain.sha(code)
        return (
            digest
            if rng.random() > 0.03
            else rng.choice([digest.upper(), digest[:-1], digest + "\n", code])
        )

    def random_decoy_code():
        return rng.choice(["S530", "J500", "L000", "B013", "Y105"])

    return [
        (
            (row_no, DECOY_ID, *[hash_or_corrupt(random_decoy_code()) for _ in cells])
            if rng.random() < 0.15
            else (row_no, ncid, *[hash_or_corrupt(plain.code(cell)) for cell in cells])
        )
        for row_no, ncid, *cells in _generate_persons(rng, shared_records, 150)
    ]


def generate_changes(rng, shared_records, n=250):
    """Generate changes with few IDs, tied timestamps, exact one-week gaps, late arrivals and redeliveries."""
    rows = []
    for change_id in rng.sample(range(10 * n), n):
        changed_at = START_TIME + timedelta(
            hours=rng.randrange(60) * 12, microseconds=rng.choice([0, 0, -1])
        )
        record = (
            (_generate_record(rng, 15)[0], *rng.choice(shared_records[:8])[1:])
            if rng.random() < 0.7
            else _generate_record(rng, 40)
        )
        change_kind = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        arrival_delay = timedelta(hours=rng.choice([0, 24, 25, 900]))
        rows.append(
            (
                change_id,
                rng.choice("aaaabbbbz"),
                change_kind,
                *record,
                changed_at,
                changed_at + arrival_delay,
            )
        )
    rows += rng.choices(rows, k=n // 5)
    return rng.sample(rows, len(rows))


def _format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue().replace("\n", " ").replace("\r", " ")


def _generate_files(rng):
    def generate_person_csv(header=PERSON_HEADER, quoting=csv.QUOTE_MINIMAL):
        records = [dict(zip(PERSON_HEADER, _generate_record(rng))) for _ in range(25)]
        lines = [
            _format_csv_line([record.get(name, "other") for name in header], quoting)
            for record in records
        ]
        malformed_lines = [
            "",
            "   ",
            "\t",
            ",,,",
            "N1,Lee",
            lines[0] + ",extra,",
            _format_csv_line(header),
            f'N2,"{"long, " * 2000}"',
        ]
        return [
            _format_csv_line(header, quoting),
            *rng.sample(lines + malformed_lines, len(lines) + len(malformed_lines)),
        ]

    bom_file_lines = generate_person_csv()
    return [
        ("roll.csv", generate_person_csv()),
        ("roll.csv", ["", "  ", *generate_person_csv(["", *PERSON_HEADER])]),
        ("Roll.CSV", generate_person_csv(PERSON_HEADER[::-1], csv.QUOTE_ALL)),
        ("../é ﬁle/x (1).csv", ["﻿" + bom_file_lines[0], *bom_file_lines[1:]]),
        (
            "twins.csv",
            generate_person_csv(
                ["ncid", *PERSON_HEADER, "", "last_name", "a.b", "c, `d`", "_c0"]
            ),
        ),
        ("gone.csv", generate_person_csv()),
        ("gone.csv", []),
        ("narrowed.csv", generate_person_csv()),
        ("narrowed.csv", ["NCID", "N1", '""', '" "']),
        ("a b.csv", generate_person_csv()),
        ("a_b.csv", [_format_csv_line(PERSON_HEADER)]),
        ("blank.csv", ["", " "]),
        ("notes.txt", generate_person_csv()),
        (".csv", generate_person_csv()),
        ("late.csv.", generate_person_csv()),
        ("y" * 300 + ".csv", [",", "1,2"]),
    ]


def _build_encode_requests():
    def source_file(name, columns=PERSON_HEADER):
        return {"file_name": name, "column_names": columns}

    return [
        *[
            (noise, "NCID", source_file("roll.csv"))
            for noise in (None, "", "101", "-0", "1.0", "٥", "10\n", "9" * 30)
        ],
        *[("10", id_col, source_file("roll.csv")) for id_col in (None, "", "ncid")],
        *[
            ("10", "NCID", source_file("roll.csv", columns))
            for columns in (None, [], ["NCID"], [None], [""], ["nope"])
        ],
        *[
            ("10", "NCID", source_file(name))
            for name in (None, "nope.csv", "notes.txt", "gone.csv", "a_b.csv")
        ],
        ("10", "NCID", None),
        ("0" * 30 + "29", "NCID", source_file("roll.csv")),
        (
            "100",
            "ncid",
            source_file(
                "twins.csv", ["NCID", "last_name", "last_name", "a.b", "c, `d`", "_c0"]
            ),
        ),
    ]


def build_tables(seed):
    """Return each table's rows as tuples, keyed by table name."""
    rng = random.Random(seed)
    shared_records = [_generate_record(rng) for _ in range(45)]
    persons_a = _generate_persons(rng, shared_records, 160)
    persons_b = _generate_persons(rng, shared_records, 130)
    encoded_c = _generate_encoded_rows(rng, shared_records)
    links = [
        (
            rng.choice(PROJECTS),
            rng.choice(encoded_c)[1],
            rng.choice(PARTNER_CODES),
            rng.choice(persons_a)[1],
            START_TIME,
        )
        for _ in range(350)
    ]
    links += [
        ("Demo", ncid, rng.choice("ab"), ncid, None) for ncid, *_ in shared_records
    ]
    review_pairs = [
        (rng.choice(persons_a)[0], rng.choice(persons_b)[0]) for _ in range(100)
    ] + [(-999, persons_b[0][0])]
    review_pairs += [
        (a[0], b[0]) for a in persons_a for b in persons_b if a[2:5] == b[2:5]
    ][::4]
    files = _generate_files(rng)
    upload_lines = [
        (upload_id, 3 * index - 5, line)
        for upload_id, (_, lines) in enumerate(files)
        for index, line in enumerate(lines)
    ]
    return {
        "persons_a": persons_a,
        "persons_b": persons_b,
        "encoded_c": encoded_c,
        "link_results": links + rng.choices(links, k=40),
        "person_changes": generate_changes(rng, shared_records),
        "pair_reviews": [
            (n, *rng.choice(review_pairs), rng.choice([True, True, False, None]))
            for n in range(300)
        ],
        "uploads": [
            (upload_id, name, START_TIME) for upload_id, (name, _) in enumerate(files)
        ],
        "upload_lines": [
            (99, 1, "no,such,upload"),
            *rng.sample(upload_lines, len(upload_lines)),
        ],
        "encode_requests": [
            (n, *request, START_TIME)
            for n, request in enumerate(_build_encode_requests())
        ],
        "recover_requests": [
            (n, name, START_TIME)
            for n, name in enumerate([*PROJECTS[:5], *PROJECTS[6:], "unknown"])
        ],
        "part": [
            (
                n,
                _generate_record(rng)[1],
                None,
                rng.choice(EDGE_CASE_CELLS),
                rng.choice([None, -3, 42, 47]),
            )
            for n in range(60)
        ],
    }


def write(tables, data_dir):
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        records = [dict(zip(TABLE_FIELDS[name], row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(TABLE_FIELDS[name])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)
