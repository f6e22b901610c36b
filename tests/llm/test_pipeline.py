import pytest

import corpus_pipeline
from phonolink.runtime import create_local_table, materialize
from tests.llm import brute_force
from tests.llm.helpers import (
    sort_rows,
    create_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
)

# The toxic term "blorg" and the password are synthetic test data.
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(150)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 120)} blorg") for doc_id in range(200, 250)
]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1]), (301, replace_words(CLEAN_DOCS[1][1], {60}))]
BENCHMARK_TEXT = generate_text("item", 30)
CONTAMINATED_DOC = (
    400,
    f"{generate_text(400, 50)} {BENCHMARK_TEXT} {generate_text(401, 50)}",
)
SECRET = (500, "my password: made-up-one")
MASKED = (500, "my password: [REDACTED]")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = create_documents_df(
        spark,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            SECRET,
            *edge_case_rows(),
        ],
    )
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS]
    create_local_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_table(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_affects_only_targeted_documents(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    distinct_edge_cases = list(dict.fromkeys(edge_case_rows()))
    expected = {
        "toxicity": [
            *CLEAN_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            SECRET,
            *edge_case_rows(),
        ],
        "near_duplicates": [
            *CLEAN_DOCS,
            CONTAMINATED_DOC,
            SECRET,
            *distinct_edge_cases,
        ],
        "decontamination": [*CLEAN_DOCS, SECRET, *distinct_edge_cases],
        "secrets": [*CLEAN_DOCS, MASKED, *distinct_edge_cases],
    }
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        assert sort_rows(docs_df.select("doc_id", "text").collect()) == sort_rows(
            expected[name]
        )
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    first_segments_df = (
        corpus_pipeline.run(spark, corpus_dir)
        .filter("start = 0")
        .select("doc_id", "doc_tokens")
    )
    assert sort_rows(first_segments_df.collect()) == sort_rows(
        (doc_id, len(ids))
        for doc_id, ids in brute_force.encode_documents(expected["secrets"])
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, name, stage):
    assert stage(spark, create_documents_df(spark, []), corpus_dir).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_tolerates_invalid_utf8(spark, corpus_dir, name, stage):
    # The text intentionally contains invalid UTF-8 bytes.
    malformed_df = spark.sql(
        "SELECT 1L AS doc_id, concat('averyveryverylongword ', string(X'FFC3')) AS text"
    )
    assert [row.doc_id for row in stage(spark, malformed_df, corpus_dir).collect()] == [
        1
    ]
