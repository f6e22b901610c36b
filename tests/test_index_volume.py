from phonolink.operators import clustering, lanes
from phonolink.operators.encoding import sign_usable
from phonolink.operators.records import union_owners
from phonolink.operators.tolerant import explode_blocking_keys
from phonolink.plans.person_index import PersonIndex
from tests.plain import collect_multiset
from tests.volumes import generate_persons_df, measure_shuffle


def test_indexing_does_not_shuffle_blocks(spark, tmp_path):
    index = PersonIndex(spark, str(tmp_path))
    signatures_df = sign_usable(
        union_owners(dict.fromkeys("ab", generate_persons_df(spark, 5000)))
    )
    result = measure_shuffle(spark, lambda: index.update(signatures_df) or index.read())
    assert len(result.rows) == 10_000 and all(
        row.person_id == f"1:a:{row.ncid}" for row in result.rows
    )
    assert result.shuffled < 8 * 10_000


def test_signature_resolution_matches_block_resolution_above_lane_row_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(lanes, "MAX_LANE_ROWS", 0)
    signatures_df = sign_usable(
        union_owners(
            {
                "a": generate_persons_df(spark, 1000, [5] * 6),
                "b": generate_persons_df(spark, 1000, [5] * 6, seed=1),
            }
        )
    )
    assert collect_multiset(
        clustering.resolve_persons_by_signature(signatures_df, 6)
    ) == collect_multiset(
        clustering.resolve_persons_by_block(explode_blocking_keys(signatures_df, 6))
    )
