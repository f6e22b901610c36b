"""Tests that CSV output is splittable or size-limited, so no single task has to read a large file."""

from pyspark.sql import functions as F

from phonolink.runtime import create_local_table
from phonolink.sources import workspace
from tests.plain import collect_multiset


def test_matches_file_is_splittable_unless_values_contain_line_breaks(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    # Synthetic CSV edge cases.
    for values, is_splittable in (
        (["#x", " ", 'a,"b"', "\\", None], True),
        (["x", "a\nb", "a\r\nb", "\r"], False),
    ):
        expected_df = create_local_table(
            spark,
            [(value, str(n)) for n in range(1000) for value in values],
            "ncid string, name string",
        )
        workspace.write_matches(expected_df, str(tmp_path), "demo", "results.csv")
        actual_df = workspace.read_matches(spark, str(tmp_path), "demo")
        assert collect_multiset(actual_df) == collect_multiset(expected_df)
        assert (
            len(collect_multiset(actual_df.select(F.spark_partition_id()))) > 1
        ) == is_splittable


def test_write_encoded_limits_rows_per_file_for_single_partition(spark, tmp_path):
    df = spark.range(250_000, numPartitions=1).selectExpr(
        *[f"string(id) AS c{n}" for n in range(7)]
    )
    workspace.write_encoded(df, str(tmp_path))
    rows_per_file_df = (
        workspace.read_encoded(spark, str(tmp_path))
        .groupBy(F.input_file_name())
        .count()
    )
    assert sorted(n_rows for _, n_rows in rows_per_file_df.collect()) == [
        50_000,
        100_000,
        100_000,
    ]


def test_exchange_file_preserves_row_order_across_part_files_of_one_task(
    spark, tmp_path
):
    df = spark.range(250_000, numPartitions=1).selectExpr(
        "id", *[f"'x' AS c{n}" for n in range(6)]
    )
    workspace.write_encoded(df, str(tmp_path), exchange_file=True)
    lines = (tmp_path / "exchange.csv").read_text().splitlines()
    assert len(list((tmp_path / "encoded").glob("part-*"))) == 3
    assert [line.partition(",")[0] for line in lines] == [
        "id",
        *map(str, range(250_000)),
    ]
