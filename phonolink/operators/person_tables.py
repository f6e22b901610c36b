"""Convert plaintext records to the schema expected by fuzzy linkage, clustering and model training.

A *person table* has a unique ``row_no``, the ID as ``ncid`` and its attributes as strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phonolink.model import ID, ROW_NO
from phonolink.operators.records import align_id, as_strings, select_attributes
from phonolink.runtime import materialize


def person_table(
    records: DataFrame, id_col: str, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Materialize the ID and attributes as a person table. Its new row numbers are valid only while it is retained."""
    aligned_df = align_id(
        as_strings(select_attributes(records, id_col, attributes)), id_col, ID
    )
    return materialize(
        aligned_df.select(F.monotonically_increasing_id().alias(ROW_NO), "*")
    )
