import pytest

from phonolink.llm.language_id import identify_languages, train_language_model
from phonolink.runtime import create_local_table
from tests.llm.helpers import sort_rows

# The sentences and all URLs are synthetic test data.
TEXTS = {
    "en": "the quick brown fox jumps over the lazy dog and then it sleeps through the whole night",
    "de": "der schnelle braune fuchs springt über den faulen hund und schläft dann die ganze nacht",
    "fr": "le renard brun rapide saute par dessus le chien paresseux et puis il dort toute la nuit",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_local_table(
            spark,
            [*TEXTS.items(), (None, "abc"), ("xx", None)],
            "lang string, text string",
        )
    )


def build_html_page(body, declared_language=None):
    return f"<html{f' lang={declared_language!r}' if declared_language else ''}><body>{body}</body></html>"


def run_language_id(spark, model, rows):
    pages_df = create_local_table(spark, rows, "page_id long, url string, html string")
    return identify_languages(
        pages_df.selectExpr("*", "1 AS host", "2 AS shares", "3 AS own"), model
    ).collect()


def languages(spark, model, pages):
    results = run_language_id(
        spark, model, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return [row.language for row in sorted(results)]


def test_text_overrides_incorrect_lang_tag_and_markup_is_ignored(spark, model):
    boilerplate = f"<script>var a='</p>{TEXTS['en'] * 9}'</script><!-- {TEXTS['en'] * 9} --><nav>{TEXTS['fr'] * 9}</nav>"
    (row,) = run_language_id(
        spark,
        model,
        [
            (
                1,
                "HTTP://me@Shop.Example.fr:80/x",
                build_html_page(boilerplate + TEXTS["de"], "en-US"),
            )
        ],
    )
    assert (row.host, row.language, row.text_language, row.declared_language) == (
        "shop.example.fr",
        "de",
        "de",
        "en",
    )


def test_pages_without_text_fall_back_to_each_metadata_signal(spark, model):
    crawl = [("http://a.big.test/", build_html_page(TEXTS["en"]))] * 90 + [
        ("http://fr.big.test/", build_html_page(TEXTS["fr"]))
    ] * 15
    crawl += [("http://www.klein.test/", build_html_page(TEXTS["de"]))] * 15
    empty_pages = [
        ("http://fr.big.test/by-host", build_html_page("")),
        ("http://new.klein.test/by-domain", build_html_page("")),
        ("http://example.at/by-suffix", build_html_page("")),
        ("http://other.invalid/by-tag", build_html_page("", "fr")),
        (
            "http://other.invalid/by-meta",
            '<meta content="de-CH" http-equiv="Content-Language">',
        ),
        ("http://other.invalid/by-crawl", build_html_page("")),
    ]
    assert languages(spark, model, empty_pages + crawl)[:6] == [
        "fr",
        "de",
        "de",
        "fr",
        "de",
        "en",
    ]


def test_lang_tag_shared_across_languages_is_downweighted(spark, model):
    def predict_language(german_tag):
        crawl = [
            (f"http://en{n}.test/", build_html_page(TEXTS["en"], "en"))
            for n in range(60)
        ]
        crawl += [
            (f"http://de{n % 15}.test/", build_html_page(TEXTS["de"], german_tag))
            for n in range(60)
        ]
        return languages(
            spark, model, [("http://de1.test/", build_html_page("", "en")), *crawl]
        )[0]

    assert (predict_language(german_tag="de"), predict_language(german_tag="en")) == (
        "en",
        "de",
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    french_page = (2, "no address", build_html_page(TEXTS["fr"] * 20_000))
    results = run_language_id(
        spark,
        model,
        [
            (None, None, None),
            (1, "", ""),
            french_page,
            french_page,
            (3, None, "<" * 50_000),
        ],
    )
    assert sort_rows((row.page_id, row.text_language) for row in results) == sort_rows(
        [(None, None), (1, None), (2, "fr"), (2, "fr"), (3, None)]
    )
    assert all(1 / 3 <= row.confidence <= 1 for row in results)
    assert languages(spark, model, [(None, None)]) == ["de"]
    assert run_language_id(spark, model, []) == []
    untrained_model = train_language_model(
        create_local_table(spark, [], "lang string, text string")
    )
    assert languages(
        spark, untrained_model, [("http://example.de/", build_html_page("abc", "en"))]
    ) == ["und"]
