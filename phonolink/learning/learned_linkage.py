"""Link entire tables using a trained match model instead of a deterministic rule."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.functions.cells import has_real_id
from phonolink.functions.phonetic import to_bitmask
from phonolink.learning.match_model import MatchModel, Tally, with_match_scores
from phonolink.model import ATTRIBUTES, ID
from phonolink.operators.tolerant import find_agreeing_pairs

# Blocking keys of four attributes each. Keys with both city and age are excluded as not selective enough.
CANDIDATE_KEYS = tuple(
    key
    for key in combinations(ATTRIBUTES, 4)
    if not {"res_city_desc", "birth_age"} <= set(key)
)


def candidate_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    blocking_keys: Sequence[Sequence[str]] = CANDIDATE_KEYS,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Return the IDs and comparison patterns of record pairs with real IDs that agree on at least one blocking key."""
    return find_agreeing_pairs(
        left_df.filter(has_real_id()),
        right_df.filter(has_real_id()),
        blocking_keys,
        attributes,
        keep=[ID],
    )


def train_link_model(
    reviews_df: DataFrame,
    blocking_keys: Sequence[Sequence[str]] = CANDIDATE_KEYS,
    attributes: Sequence[str] = ATTRIBUTES,
) -> MatchModel:
    """Fit a model on all labelled comparison patterns, then tune its decision threshold on candidate pairs only."""
    masks = [to_bitmask(map(attributes.index, key)) for key in blocking_keys]
    is_candidate = reduce(
        or_, [F.col("agreement").bitwiseAND(mask) == mask for mask in masks]
    )
    non_candidate_tally, candidate_tally = Tally.by_fold(
        reviews_df, len(attributes), is_candidate.cast("int"), 2
    )
    return MatchModel.fit(
        Tally.merged([non_candidate_tally, candidate_tally])
    ).tuned_for_f1(candidate_tally)


def score_candidates(candidates_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``n_agree``, ``match_score`` and ``is_link``, which is true for scores of at least 0.5."""
    return with_match_scores(candidates_df, model_df).withColumns(
        {"n_agree": F.bit_count("agreement"), "is_link": F.col("match_score") >= 0.5}
    )
