"""Command-line interface with a subcommand for each exchange step and one for running built-in queries."""

import argparse
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from phonolink.plans.exchange import (
    LINK_METHODS,
    Owner,
    link_project,
    recover_from_files,
    recover_project,
    run_exchange,
)
from phonolink.plans.projects import import_link_results
from phonolink.plans.publish import (
    encode_file,
    mask_record_ids,
    publish_exchange_file,
    raise_noise,
)
from phonolink.queries.index import get_query_registry
from phonolink.runtime import build_session
from phonolink.sources.catalog import catalog
from phonolink.sources.csv_files import read_records
from phonolink.sources.workspace import ingest, read_encoded


def _list_datasets(spark: SparkSession, folder: str) -> None:
    """List the CSV datasets in a folder with their columns."""
    for name, columns in catalog(spark, folder).orderBy("name").toLocalIterator():
        print(f"{name}: {', '.join(columns)}")


def _top_up_decoys(spark: SparkSession, workspace: str, **settings) -> None:
    """Add decoys to a workspace's published table until it reaches the target noise level."""
    raise_noise(read_encoded(spark, workspace), workspace, **settings)


def _mask_ids(
    spark: SparkSession,
    workspace: str,
    public_workspace: str,
    map_path: str,
    **settings,
) -> None:
    """Publish a workspace's table with tokenized IDs and save a private token-to-ID mapping."""
    mask_record_ids(
        read_encoded(spark, workspace), public_workspace, map_path, **settings
    )


def _import_links(
    spark: SparkSession, source: str, workspace: str, multiline: bool
) -> None:
    """Land an outside linker's CSV of several projects as one linkage result each."""
    import_link_results(read_records(spark, source, multiline), workspace)


def _run_linkage_pipeline(
    spark: SparkSession,
    left: Sequence[str],
    right: Sequence[str],
    multiline: bool,
    **settings,
) -> None:
    """Encode two owners' files, link them and recover each owner's matches."""
    run_exchange(
        spark,
        Owner(*left, multiline=multiline),
        Owner(*right, multiline=multiline),
        **settings,
    )


def _list_queries() -> None:
    """List the built-in queries with their descriptions."""
    for name, query in sorted(get_query_registry().items()):
        print(f"{name}: {query.__doc__}")


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    """Run a built-in query on a folder of Parquet tables."""
    result_df = get_query_registry()[name](spark, data_dir)
    if output is None:
        result_df.show()
    else:
        result_df.write.parquet(output)


def _read_secret_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8").rstrip("\n")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--multiline",
        action="store_true",
        help="cells may hold line breaks; files are not split",
    )


def _add_decoy_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--id", dest="id_col", required=True, help="the ID column, which stays in clear"
    )
    parser.add_argument(
        "--noise", type=int, required=True, help="decoys per 100 records, from 0 to 100"
    )
    parser.add_argument(
        "--secret-file",
        dest="secret",
        type=_read_secret_file,
        help="key the digests with this secret",
    )


def _add_encoding_options(parser: argparse.ArgumentParser) -> None:
    _add_source_options(parser)
    _add_decoy_options(parser)
    parser.add_argument(
        "--columns", nargs="+", help="the attributes to publish (default: all)"
    )


def _add_method_option(parser: argparse.ArgumentParser, default: str) -> None:
    help_text = "list exact links pair by pair or in groups, or let one attribute disagree (default: %(default)s)"
    parser.add_argument(
        "--method", choices=list(LINK_METHODS), default=default, help=help_text
    )


def _add_recovery_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--id", dest="id_col", help="the ID column (default: detected from the values)"
    )
    parser.add_argument(
        "--link-id",
        dest="link_id_col",
        help="its name in the linkage result, such as left_id",
    )
    parser.add_argument(
        "--without-id",
        dest="keep_id",
        action="store_false",
        help="release the digests alone",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand's options are passed to its ``job`` as keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="phonolink", description="Phonetic record linkage on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., object], *positional_args: str
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    add_command("catalog", _list_datasets, "folder")
    _add_source_options(add_command("ingest", ingest, "source", "workspace", "name"))

    encode_parser = add_command("encode", encode_file, "source", "workspace")
    _add_encoding_options(encode_parser)
    encode_parser.add_argument(
        "--seed", help="makes decoys and row order repeatable; keep it private"
    )
    encode_parser.add_argument(
        "--lifelike",
        action="store_true",
        help="draw decoys that follow the real code frequencies",
    )
    encode_parser.add_argument(
        "--standardize",
        action="store_true",
        help="drop accents, spaces and punctuation first",
    )
    encode_parser.add_argument(
        "--exchange-file",
        action="store_true",
        help="also write the table as a single file",
    )

    _add_decoy_options(add_command("top-up", _top_up_decoys, "workspace"))

    mask_parser = add_command(
        "mask", _mask_ids, "workspace", "public_workspace", "map_path"
    )
    mask_parser.add_argument(
        "--id",
        dest="id_col",
        required=True,
        help="the ID column, which the tokens replace",
    )
    mask_parser.add_argument(
        "--secret-file",
        dest="secret",
        type=_read_secret_file,
        required=True,
        help="a secret of your own",
    )

    publish_parser = add_command("publish", publish_exchange_file, "workspace")
    publish_parser.add_argument(
        "--by", help="the attribute to sort by (default: a random one)"
    )
    publish_parser.add_argument(
        "--id", dest="id_col", help="the ID column (default: detected from the values)"
    )

    link_parser = add_command(
        "link", link_project, "left", "right", "linker_workspace", "project"
    )
    _add_source_options(link_parser)
    link_parser.add_argument(
        "--id", dest="id_col", required=True, help="the ID column of both tables"
    )
    link_parser.add_argument(
        "--on",
        nargs="+",
        help="the attributes that must agree (default: all shared ones)",
    )
    _add_method_option(link_parser, default="pairs")

    _add_source_options(
        add_command("import-links", _import_links, "source", "workspace")
    )

    recover_parser = add_command("recover", recover_project, "workspace", "project")
    _add_recovery_options(recover_parser)
    recover_parser.add_argument(
        "--linker-workspace",
        help="where the linkage result is (default: the owner's workspace)",
    )

    recover_file_parser = add_command(
        "recover-file",
        recover_from_files,
        "published",
        "result",
        "workspace",
        "project",
    )
    _add_recovery_options(recover_file_parser)
    _add_source_options(recover_file_parser)

    exchange_parser = add_command(
        "exchange", _run_linkage_pipeline, "linker_workspace", "project"
    )
    for side in ("--left", "--right"):
        exchange_parser.add_argument(
            side, nargs=2, required=True, metavar=("SOURCE", "WORKSPACE")
        )
    _add_encoding_options(exchange_parser)
    _add_method_option(exchange_parser, default="groups")
    exchange_parser.add_argument(
        "--compress", action="store_true", help="write all CSV parts with gzip"
    )
    exchange_parser.add_argument(
        "--run-id", help="give the same ID again to go on from the last finished stage"
    )

    add_command("queries", _list_queries)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(get_query_registry()),
        metavar="name",
        help="see the queries command",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show the first rows)",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 2 on invalid or missing input. Other errors propagate."""
    job_kwargs = vars(build_parser().parse_args(argv))
    job = job_kwargs.pop("job")
    if job is _list_queries:
        _list_queries()
        return 0
    try:
        job(spark or build_session(), **job_kwargs)
    except (ValueError, FileNotFoundError) as error:
        print(f"phonolink: {error}", file=sys.stderr)
        return 2
    return 0
