"""Command-line interface for the batch jobs: ``python -m basketloom <command> ...``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from basketloom.jobs.comparison import compare_directory
from basketloom.jobs.ingest import CsvLoader
from basketloom.jobs.mining_report import (
    BY_ITEMS,
    BY_ROWS,
    mine_retail_files,
    mine_review_files,
)
from basketloom.operators.cosine import score_text_pairs
from basketloom.operators.son import DEFAULT_CHUNKS
from basketloom.sources.folders import Folder
from basketloom.sources.submissions import PYTHON_EXTENSION

_RETAIL_RULES = {"items": BY_ITEMS, "rows": BY_ROWS}
_LOADERS = {"reviews": CsvLoader.for_reviews, "retail": CsvLoader.for_retail}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active or a new Spark session and print a one-line summary."""
    args = _parser().parse_args(argv)
    print(args.run(SparkSession.builder.getOrCreate(), args))


def _run_reviews(spark: SparkSession, args: argparse.Namespace) -> str:
    """Report the frequent sets of businesses or users in user,business CSV files."""
    itemsets = mine_review_files(
        spark, args.case, args.support, args.input, args.output, args.chunks
    )
    return f"{itemsets.count()} frequent itemsets; report in {args.output}/report"


def _run_retail(spark: SparkSession, args: argparse.Namespace) -> str:
    """Report the frequent sets of products in till lines."""
    itemsets = mine_retail_files(
        spark,
        args.filter,
        args.support,
        args.input,
        args.output,
        args.format,
        _RETAIL_RULES[args.measure],
        args.chunks,
    )
    return f"{itemsets.count()} frequent itemsets; report in {args.output}/report"


def _load(spark: SparkSession, args: argparse.Namespace) -> str:
    """Load CSV files into a typed table and a quarantine, skipping lines loaded before."""
    loader = _LOADERS[args.kind](spark, args.output)
    loader.load_files(args.input)
    return f"{loader.records.read().count()} records, {loader.quarantine.read().count()} rejected"


def _compare_folders(spark: SparkSession, args: argparse.Namespace) -> str:
    """Score every two files that share a folder below the input directory."""
    scores = compare_directory(spark, args.input, args.extension)
    return f"scores in {Folder(spark, args.output).publish('scores', scores.write.parquet)}"


def _compare_texts(spark: SparkSession, args: argparse.Namespace) -> str:
    """Print the similarity of two strings."""
    pair_df = spark.range(1).withColumns(
        {"text_a": F.lit(args.a), "text_b": F.lit(args.b)}
    )
    return f"{score_text_pairs(pair_df, 'id').first().score:.6f}"


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    reviews_parser = add_command("mine-reviews", _run_reviews)
    reviews_parser.add_argument(
        "case", type=int, choices=(1, 2), help="1: businesses, 2: users"
    )

    retail_parser = add_command("mine-retail", _run_retail)
    retail_parser.add_argument(
        "filter", type=int, help="only baskets larger than this are mined"
    )
    retail_parser.add_argument(
        "--format", choices=("csv", "parquet", "extract"), default="csv"
    )
    retail_parser.add_argument(
        "--measure",
        choices=_RETAIL_RULES,
        default="items",
        help="count a basket's distinct items, or its rows with customers' leading zeros removed",
    )

    for subparser in (reviews_parser, retail_parser):
        subparser.add_argument(
            "support", type=int, help="baskets that a frequent set needs"
        )
        subparser.add_argument(
            "--chunks",
            type=int,
            default=DEFAULT_CHUNKS,
            help="chunks that nominate candidates",
        )

    load_parser = add_command("load", _load)
    load_parser.add_argument("kind", choices=_LOADERS)

    folders_parser = add_command("compare-folders", _compare_folders)
    folders_parser.add_argument("--extension", default=PYTHON_EXTENSION)

    for subparser in (reviews_parser, retail_parser, load_parser, folders_parser):
        subparser.add_argument("input", help="file or folder to read")
        subparser.add_argument("output", help="folder to write under")

    texts_parser = add_command("compare-texts", _compare_texts)
    texts_parser.add_argument("a")
    texts_parser.add_argument("b")
    return parser
