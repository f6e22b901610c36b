"""Phonetic record linkage on Spark: data owners match person records without exchanging plaintext values."""

from phonolink.model import ATTRIBUTES, DECOY_ID
from phonolink.operators.clustering import cluster_published
from phonolink.operators.decoys import (
    add_decoys,
    decoy_codes,
    make_decoys,
    noise_budget,
)
from phonolink.operators.encoding import (
    digest_columns,
    encode_attributes,
    encode_dataset,
    encode_records,
    flag_digests,
    obscure_order,
    phonetic_codes,
)
from phonolink.operators.linking import link, link_in_groups
from phonolink.operators.person_tables import person_table
from phonolink.operators.records import (
    align_id,
    as_strings,
    drop_decoys,
    drop_incomplete,
    release_columns,
    sample_records,
    select_attributes,
)
from phonolink.operators.recovery import join_links, keep_linked, recover_matches
from phonolink.operators.tolerant import link_tolerantly
from phonolink.operators.validation import detect_id_column
from phonolink.plans.exchange import (
    Owner,
    link_project,
    recover_from_files,
    recover_project,
    run_exchange,
)
from phonolink.plans.publish import encode_file, publish_exchange_file
from phonolink.runtime import build_session
from phonolink.sources.catalog import catalog
from phonolink.sources.csv_files import compact_csv, read_records
from phonolink.sources.workspace import (
    ingest,
    read_encoded,
    read_input,
    read_links,
    read_matches,
    write_encoded,
    write_links,
    write_matches,
)

__all__ = [
    "ATTRIBUTES",
    "DECOY_ID",
    "Owner",
    "add_decoys",
    "align_id",
    "as_strings",
    "build_session",
    "catalog",
    "cluster_published",
    "compact_csv",
    "decoy_codes",
    "detect_id_column",
    "digest_columns",
    "drop_decoys",
    "drop_incomplete",
    "encode_attributes",
    "encode_dataset",
    "encode_file",
    "encode_records",
    "flag_digests",
    "ingest",
    "join_links",
    "keep_linked",
    "link",
    "link_in_groups",
    "link_project",
    "link_tolerantly",
    "make_decoys",
    "noise_budget",
    "obscure_order",
    "person_table",
    "phonetic_codes",
    "publish_exchange_file",
    "read_encoded",
    "read_input",
    "read_links",
    "read_matches",
    "read_records",
    "recover_from_files",
    "recover_matches",
    "recover_project",
    "release_columns",
    "run_exchange",
    "sample_records",
    "select_attributes",
    "write_encoded",
    "write_links",
    "write_matches",
]
