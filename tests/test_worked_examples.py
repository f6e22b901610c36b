"""Small test cases with hand-computed results. Each letter represents a value with a distinct phonetic code."""

import math
import random
from collections import Counter

import pytest

import phonolink
from phonolink.learning.rarity import score_links_by_idf
from phonolink.model import ATTRIBUTES, DECOY_ID
from phonolink.operators import clustering, link_audits, linking, privacy
from phonolink.operators.encoding import sign_usable
from phonolink.plans.person_index import PersonIndex
from phonolink.plans.reviews import finalize_linkage
from phonolink.runtime import create_local_table
from phonolink.sources.files import HadoopFiles
from tests import plain
from tests.plain import collect_multiset, create_persons_df


def create_records_df(spark, *rows, encode=lambda value: value):
    """Create a DataFrame from strings of an ID and six values. ``_`` maps to null and the ID ``decoy`` to ``DECOY_ID``."""
    parsed_rows = [
        [None if token == "_" else token for token in row.split()] for row in rows
    ]
    encoded_rows = [
        (ncid and ncid.replace("decoy", DECOY_ID), *[v and encode(v) for v in values])
        for ncid, *values in parsed_rows
    ]
    return plain.create_table_df(
        spark, "persons_a", [(row_no, *row) for row_no, row in enumerate(encoded_rows)]
    )


def create_encoded_df(spark, *rows):
    return create_records_df(
        spark, *rows, encode=lambda value: plain.sha(plain.code(value))
    )


def link_results(spark, *rows):
    return plain.create_table_df(spark, "link_results", [(*row, None) for row in rows])


def test_link_in_passes_skips_ties_and_excludes_already_linked_records(spark):
    left_df = create_records_df(
        spark,
        "1 A A A A A A",
        "2 A A A B A A",
        "3 T T T T T T",
        "4 T T T T T T",
        "5 N N N _ N N",
    )
    right_df = create_records_df(
        spark, "1 A A A A A A", "2 A A A C A A", "3 T T T T T T", "5 N N N N N N"
    )
    assert collect_multiset(
        linking.link_in_passes(left_df, right_df, [ATTRIBUTES, ATTRIBUTES[:3]])
    ) == Counter([(0, 0, 1), (1, 1, 2)])


def test_link_swapped_allows_only_name_swaps_and_compares_names_as_multiset(spark):
    right_df = create_records_df(
        spark,
        "1 A A B S T U",
        "2 B A A S T U",
        "3 A B B S T U",
        "4 A A B T S U",
        "5 A _ B S T U",
        "_ A A B S T U",
    )
    assert collect_multiset(
        linking.link_swapped(create_persons_df(spark, ["A A B S T U"]), right_df)
    ) == Counter([(0, 0, False), (0, 1, True)])


def test_tolerant_links_include_exact_links_on_malformed_values(spark):
    df = create_local_table(
        spark,
        [("1", "A" * 64, "B" * 64), ("2", "cut", None)],
        "id string, x string, y string",
    )
    assert collect_multiset(phonolink.link(df, df, "id")) == {("1", "1"): 1}
    assert collect_multiset(phonolink.link_tolerantly(df, df, "id")) == Counter(
        [("1", "1", 2, None), ("2", "2", 1, "y")]
    )


def test_verify_link_results_reports_each_finding_type(spark):
    own_df = create_encoded_df(
        spark, "1 A A A A A A", "1 B B B B B B", "2 C C C C C C", "3 _ A A A A A"
    )
    partner_df = create_records_df(spark, "x B B B B B B", "y C C C C C D")
    links = [
        ("P", "1", "a", "x"),
        ("p", "1", "a", "x"),
        ("p", "2", "a", "y"),
        ("p", "3", "a", "x"),
    ]
    links += [
        ("p", DECOY_ID, "a", "x"),
        ("p", DECOY_ID, "a", None),
        (None, "1", "z", "x"),
    ]
    assert collect_multiset(
        link_audits.verify_link_results(
            link_results(spark, *links), own_df, {"a": partner_df}
        )
    ) == Counter(
        [
            ("p", "confirmed", 2, 1),
            ("p", "disagrees", 1, 1),
            ("p", "unknown_id", 1, 1),
            ("p", "decoy", 1, 1),
            ("p", "incomplete", 1, 1),
            ("", "incomplete", 1, 1),
        ]
    )


def test_golden_record_vote_ignores_nulls_and_breaks_ties_by_first_value(spark):
    records_df = create_records_df(
        spark,
        "p A A _ S A A",
        "q A A M S A A",
        "r A A N S A A",
        "s Z Z _ _ Z Z",
        "t Z Z _ _ Z Z",
        "_ A A N S A A",
    )
    assert collect_multiset(
        clustering.build_golden_records(
            records_df, clustering.assign_persons(records_df)
        )
    ) == Counter(
        [
            (0, "p", *"AAMSAA", 3),
            (3, "s", "Z", "Z", None, None, "Z", "Z", 1),
            (4, "t", "Z", "Z", None, None, "Z", "Z", 1),
        ]
    )


def test_project_overlap_counts_only_released_ids(spark):
    own_df = create_encoded_df(
        spark,
        "1 A A A A A A",
        "1 B B B B B B",
        "2 A A A A A A",
        "3 A A A A A A",
        "4 _ A A A A A",
    )
    project_id_pairs = [
        ("P", "1"),
        ("p", "1"),
        ("p", "2"),
        ("p", "4"),
        ("q", "1"),
        ("q", "3"),
        ("q", "4"),
        ("r", "4"),
        (None, "1"),
    ]
    links_df = link_results(spark, *[(*pair, "a", "x") for pair in project_id_pairs])
    assert collect_multiset(link_audits.project_overlap(links_df, own_df)) == {
        ("p", "q", 2, 2, 1, 1 / 3): 1
    }


def test_decoy_link_cost_decreases_as_more_attributes_must_match(spark):
    own_df = create_records_df(
        spark, "1 A A A A A A", "2 A A A A A A", "3 B B B B B B", "4 B _ B B B B"
    )
    partner_df = create_encoded_df(
        spark,
        "x A A A A A A",
        "decoy A Z Z Z Z Z",
        "decoy B B Z Z Z Z",
        "_ B B B B B B",
        "decoy A _ A A A A",
    )
    zero_cost_rows = [(n_attributes, 2, 0, 2, 0) for n_attributes in (3, 4, 5, 6)]
    assert collect_multiset(privacy.decoy_link_cost(own_df, partner_df)) == Counter(
        [(1, 5, 3, 3, 1), (2, 3, 1, 3, 1), *zero_cost_rows]
    )


def test_frequency_exposure_audit_breaks_ties_lexicographically(spark):
    name_rows = [f"1 {name} _ _ _ _ _" for name in "AAABC_"]
    audit_df = privacy.frequency_exposure_audit(
        create_encoded_df(spark, *name_rows),
        create_records_df(spark, *name_rows, "1 D _ _ _ _ _"),
    )
    second_hash, third_hash = sorted(map(plain.sha, ["B000", "C000"]))
    assert collect_multiset(audit_df) == Counter(
        [
            ("last_name", 1, plain.sha("A000"), 3, "A000", 3, True),
            (
                "last_name",
                2,
                second_hash,
                1,
                "B000",
                1,
                second_hash == plain.sha("B000"),
            ),
            ("last_name", 3, third_hash, 1, "C000", 1, third_hash == plain.sha("C000")),
        ]
    )


def test_link_score_sums_idf_of_matching_codes(spark):
    left_df = create_records_df(
        spark, "1 R A A A A A", "2 C B A A A _", "decoy R A A A A A"
    )
    right_df = create_records_df(spark, "1 R A A A A A", "2 C B A A A Z")
    scores = {
        row[:3]: row.evidence_bits
        for row in score_links_by_idf(left_df, right_df).collect()
    }
    assert scores == {
        (0, 0, 6): pytest.approx(1 + 1 + math.log2(3 / 2)),
        (1, 1, 5): pytest.approx(1 + 1),
    }


def test_estimate_false_links_recovers_known_false_link_rate(spark):
    # Simulate a linker that finds 8,000 true links and links 300 partner records to ten random rows each.
    rng = random.Random(4)
    ids = [str(i) for i in range(8000)] + [DECOY_ID] * 2000
    random_links = [("p", rng.choice(ids), "a", f"stray{i % 300}") for i in range(3000)]
    links_df = link_results(
        spark, *[("p", ncid, "a", ncid) for ncid in ids[:8000]], *random_links
    )
    n_false = sum(ncid != DECOY_ID for _, ncid, _, _ in random_links)
    (estimate,) = link_audits.estimate_false_links(
        links_df, create_local_table(spark, zip(ids), "ncid string")
    ).collect()
    assert (estimate.n_links, estimate.n_decoy_links) == (
        8000 + n_false,
        3000 - n_false,
    )
    assert estimate.false_share_error < 0.01
    assert estimate.false_share == pytest.approx(
        n_false / (8000 + n_false), abs=3 * estimate.false_share_error
    )


def test_latest_review_overrides_match_rule_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    left_df = create_persons_df(spark, ["A A A A A A", "B B B B B B"])
    right_df = create_persons_df(
        spark, ["A A A A A A", "A A A A A A", "B B B B B X", "Z Z Z Z Z Z"]
    )
    reviews = [
        (1, 0, 1, True),
        (2, 0, 1, False),
        (3, 0, 1, None),
        (4, 1, 3, True),
        (5, 0, 3, False),
        (6, 1, 9, True),
    ]

    def finalize_and_read_outputs(reviews):
        pairs_df = finalize_linkage(
            left_df,
            right_df,
            plain.create_table_df(spark, "pair_reviews", reviews),
            str(tmp_path),
            "P",
        )
        pending_lines = [
            line
            for part in plain.read_part_lines(tmp_path / "pending/project=p")
            for line in part[1:]
        ]
        return (
            collect_multiset(pairs_df.drop("left_id", "right_id")),
            set(collect_multiset(phonolink.read_links(spark, str(tmp_path), "p"))),
            pending_lines,
        )

    expected_decisions = [
        (0, 0, 6, None, "accepted"),
        (0, 1, 6, 2, "rejected"),
        (1, 2, 5, None, "pending"),
        (1, 3, 0, 4, "confirmed"),
    ]
    assert finalize_and_read_outputs(reviews) == (
        Counter(expected_decisions),
        {("id0", "id0"), ("id1", "id3")},
        ["1,2,id1,id2,5"],
    )
    assert finalize_and_read_outputs([*reviews, (7, 1, 2, True), (8, 1, 3, False)])[
        1:
    ] == ({("id0", "id0"), ("id1", "id2")}, [])


def test_person_ids_are_stable_across_merges_splits_and_interrupted_updates(
    spark, tmp_path, monkeypatch
):
    def update_index(**letters_by_record):
        rows = [
            (record_key[0], record_key[1:], *[letter] * 6)
            for record_key, letters in letters_by_record.items()
            for letter in letters
        ]
        schema = ", ".join(
            f"{name} string" for name in ("owner_code", "ncid", *ATTRIBUTES)
        )
        index.update(sign_usable(create_local_table(spark, rows, schema)))
        return {
            owner + ncid: person_id for owner, ncid, person_id in index.read().collect()
        }

    index = PersonIndex(spark, str(tmp_path))
    initial_ids = update_index(a1="M", a2="N", b2="N", a3="S", b3="S", a4="G", a5="M")
    assert initial_ids == dict(
        a1="1:a:1",
        a2="1:a:2",
        b2="1:a:2",
        a3="1:a:3",
        b3="1:a:3",
        a4="1:a:4",
        a5="1:a:5",
    )
    updated_records = dict(a0="M", a1="M", a2="N", b2="MN", a3="S", b3="T")
    with monkeypatch.context() as patch:
        patch.setattr(HadoopFiles, "leave_receipt", lambda *_: None)
        assert update_index(**updated_records) == initial_ids
    updated_ids = update_index(**updated_records)
    assert updated_ids == dict(
        a0="1:a:1", a1="1:a:1", a2="1:a:1", b2="1:a:1", a3="1:a:3", b3="2:b:3"
    )
    assert dict(index.retired().collect()) == {
        "1:a:2": "1:a:1",
        "1:a:4": None,
        "1:a:5": None,
    }
    assert update_index(**updated_records) == updated_ids and index.retired().isEmpty()
