import pytest

from phonolink.llm.license_scan import scan_licenses
from phonolink.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm import brute_force
from tests.llm.helpers import (
    sort_rows,
    create_documents_df,
    edge_case_rows,
    get_executed_plan,
    generate_text,
)

BSD_LICENSE_TEXT = next(
    template.text for template in TEMPLATES if template.label == "bsd"
)


def notices(spark, texts, **options):
    results = (
        scan_licenses(create_documents_df(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(notice) for notice in row.notices] for row in results]


def test_license_names_match_brute_force_on_edge_cases(spark):
    texts = [
        "MIT License",
        "the mit-license, APACHE\n\nlicense; General_Public_License mit license",
        "mit licenses, émit license, mİt license, general license, mit",
        "general general public license apache",
    ]
    rows = [*enumerate(texts), (1, texts[1]), *edge_case_rows()]
    expected = []
    for doc_id, text in rows:
        n_words, matches = brute_force.find_license_names(text)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        expected.append(
            (
                doc_id,
                n_words,
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    assert sort_rows(
        scan_licenses(create_documents_df(spark, rows)).drop("notices").collect()
    ) == sort_rows(expected)


def test_detects_every_template_at_correct_offset(spark):
    results = notices(
        spark,
        [
            f"{generate_text(i, i)} {template.text} {generate_text(1, i % 3)}"
            for i, template in enumerate(TEMPLATES)
        ],
    )
    for i, template in enumerate(TEMPLATES):
        assert (template.label, 1.0, i) in results[i]


def test_tolerates_edits_but_requires_key_phrases_and_word_order(spark):
    reworded, truncated, missing_key_phrase, reversed_, unlicensed = notices(
        spark,
        [
            BSD_LICENSE_TEXT.replace("modification,", "any further changes"),
            BSD_LICENSE_TEXT.removeprefix("Redistribution and "),
            BSD_LICENSE_TEXT.replace("are permitted", "are not permitted"),
            " ".join(reversed(BSD_LICENSE_TEXT.split()))
            + " source and binary forms are permitted",
            generate_text(1, 200),
        ],
    )
    assert [label for label, *_ in reworded + truncated] == ["bsd", "bsd"]
    assert 0.7 <= reworded[0][1] < 1
    assert missing_key_phrase == reversed_ == unlicensed == []


def test_handles_long_document_with_many_notices(spark):
    (row,) = scan_licenses(
        create_documents_df(
            spark,
            [(1, f"{generate_text(1, 95)} Released under the MIT License. " * 2000)],
        )
    ).collect()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
        200_000,
        2000,
        98,
        199_998,
    )
    assert list(map(tuple, row.notices)) == [("mit", 1.0, 95)]


def test_words_with_high_document_frequency_are_downweighted(spark):
    template = LicenseTemplate("own", "common alpha beta gamma scarce", ("beta",))
    texts = ["alpha beta gamma scarce", "common alpha beta gamma", *["common"] * 50]
    without_common, without_scarce, *_ = notices(
        spark, texts, templates=[template], min_score=0.5
    )
    assert without_common[0][1] > 0.9 > without_scarce[0][1]


def test_handles_empty_input_avoids_python_udfs_and_validates_min_score(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    plan = get_executed_plan(
        scan_licenses(create_documents_df(spark, [(1, BSD_LICENSE_TEXT)]))
    )
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian")
    )
    with pytest.raises(ValueError, match="min_score"):
        scan_licenses(create_documents_df(spark, []), min_score=0)
