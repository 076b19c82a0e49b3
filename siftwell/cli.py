"""Run one of the jobs from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from siftwell.ml.persistence import score_with_artifact
from siftwell.operators.sql import run_sql
from siftwell.plans.catalog_cleaning import GBP_TO_INR, Cleaning
from siftwell.plans.catalog_etl import run_catalog_etl
from siftwell.plans.catalog_load import load_catalog, read_catalog
from siftwell.plans.crawl import CATEGORIES_PER_SHOP
from siftwell.plans.exploration import explore_passengers
from siftwell.plans.passenger_files import read_passengers
from siftwell.plans.support_desk import SupportDesk, answer_requests
from siftwell.plans.survival import run_study
from siftwell.retrieval.chat import ChatEndpoint, ChatModel, LiveModel, RecordedModel
from siftwell.retrieval.corpus import Corpus, index_folder
from siftwell.retrieval.encoders import (
    DEFAULT_DIMS,
    Encoder,
    HashingEncoder,
    sentence_encoder,
)
from siftwell.retrieval.intent import accepted_questions
from siftwell.session import build_session
from siftwell.sources.csv_types import InferredCsv
from siftwell.sources.tables import read_table, write_table
from siftwell.streaming.answers import AnswerStream
from siftwell.streaming.article_index import ArticleIndex
from siftwell.streaming.batches import Arrivals
from siftwell.streaming.page_cards import PageCards
from siftwell.streaming.predictions import PredictionStream

Job = Callable[[SparkSession, Namespace], None]


def catalog(spark: SparkSession, args: Namespace) -> None:
    """Turn stored shop pages into catalog tables and reports."""
    responses = read_table(spark, args.data, "catalog_pages")
    run = run_catalog_etl(responses, args.out, args.categories_per_shop, args.rate)
    run.reports.reports["q5"].orderBy("category_name", "rnk").show()


def load(spark: SparkSession, args: Namespace) -> None:
    """Clean scraped records and store them as catalog tables."""
    load_catalog(
        Cleaning.of(read_table(spark, args.data, "raw_books")).records(args.rate),
        ["row_id"],
        args.out,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run SQL text over stored catalog tables."""
    tables = read_catalog(spark, args.tables)
    write_table(
        run_sql(args.sql, tables, args.integer_flags), f"{args.out}/result"
    ).show()


def import_csv(spark: SparkSession, args: Namespace) -> None:
    """Store CSV files that have no schema as a typed table."""
    inferred = InferredCsv.read(spark, args.csv)
    inferred.store(args.out)
    write_table(inferred.report(), f"{args.out}/columns").show(100)


def explore(spark: SparkSession, args: Namespace) -> None:
    """Profile, clean and explore the passenger table."""
    explore_passengers(_read_passengers(spark, args), args.out).findings.show(100)


def study(spark: SparkSession, args: Namespace) -> None:
    """Train, compare, tune and save the survival models."""
    run_study(_read_passengers(spark, args), args.out).summary.show(100)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score passengers with a saved classifier."""
    passengers = _read_passengers(spark, args, needs_label=False)
    write_table(
        score_with_artifact(args.model, passengers), f"{args.out}/scores"
    ).show()


def index(spark: SparkSession, args: Namespace) -> None:
    """Index a folder of policy files."""
    index_folder(spark, args.documents, f"{args.out}/index", _build_encoder(args))


def answer(spark: SparkSession, args: Namespace) -> None:
    """Answer the table of support questions."""
    answer_requests(
        _desk(spark, args), read_table(spark, args.data, "questions"), args.out
    ).responses.show()


def audit(spark: SparkSession, args: Namespace) -> None:
    """Find the model's answers that cite documents it was not shown."""
    audited = _desk(spark, args).audit(
        accepted_questions(read_table(spark, args.data, "questions"))
    )
    write_table(audited, f"{args.out}/audit").groupBy("verdict").count().show()


def follow_pages(spark: SparkSession, args: Namespace) -> None:
    """Keep each page's product cards current as responses arrive."""
    PageCards(spark, args.out).follow(_build_arrivals(args)).awaitTermination()


def follow_articles(spark: SparkSession, args: Namespace) -> None:
    """Keep the article index current as revisions arrive."""
    articles = ArticleIndex(spark, args.out)
    articles.follow(_build_arrivals(args)).awaitTermination()
    articles.report_size()


def follow_questions(spark: SparkSession, args: Namespace) -> None:
    """Answer support questions as they arrive."""
    AnswerStream(spark, _desk(spark, args), args.out).follow(
        _build_arrivals(args)
    ).awaitTermination()


def follow_manifests(spark: SparkSession, args: Namespace) -> None:
    """Score new passengers as their CSV files arrive."""
    PredictionStream(spark, args.model, args.out).follow(
        _build_arrivals(args)
    ).awaitTermination()


def _read_passengers(
    spark: SparkSession, args: Namespace, needs_label: bool = True
) -> DataFrame:
    if args.csv:
        return read_passengers(spark, args.csv, f"{args.out}/input", needs_label)
    # Read by its own schema: the declared one would turn a column that is lacking into nulls.
    return spark.read.parquet(args.table or f"{args.data}/passengers.parquet")


def _build_arrivals(args: Namespace) -> Arrivals:
    return Arrivals(args.arrivals, args.files_per_batch, args.interval)


def _build_encoder(args: Namespace) -> Encoder:
    return (
        sentence_encoder(args.encoder, args.dims)
        if args.encoder
        else HashingEncoder(args.dims)
    )


def _load_chat_model(spark: SparkSession, args: Namespace) -> ChatModel | None:
    if args.endpoint:
        return LiveModel(ChatEndpoint(*args.endpoint).connect, args.calls_per_task)
    return RecordedModel(spark.read.parquet(args.replies)) if args.replies else None


def _desk(spark: SparkSession, args: Namespace) -> SupportDesk:
    return SupportDesk(
        Corpus(spark.read.parquet(args.index), args.dims),
        _load_chat_model(spark, args),
        _build_encoder(args),
    )


def build_parser() -> ArgumentParser:
    """The command line: one subcommand per job."""
    data, passengers, pricing, encoding, desk, stream = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    origin = passengers.add_mutually_exclusive_group(required=True)
    origin.add_argument("--data", help="folder of the input tables")
    origin.add_argument("--table", help="Parquet table of passengers")
    origin.add_argument("--csv", help="CSV file or folder of passengers, with headers")
    pricing.add_argument(
        "--rate", type=float, default=GBP_TO_INR, help="rupees per pound"
    )
    encoding.add_argument(
        "--encoder", help="pretrained sentence model; by default, hashed word pieces"
    )
    encoding.add_argument(
        "--dims", type=int, default=DEFAULT_DIMS, help="width of the encoder's vectors"
    )
    desk.add_argument(
        "--index", required=True, help="index built with the same encoder"
    )
    mode = desk.add_mutually_exclusive_group()
    mode.add_argument(
        "--replies", help="table of recorded model replies to answer from"
    )
    mode.add_argument(
        "--endpoint",
        nargs=3,
        metavar=("URL", "MODEL", "KEY_VARIABLE"),
        help="hosted model to ask",
    )
    desk.add_argument(
        "--calls-per-task",
        type=int,
        default=1,
        help="calls to the hosted model in flight per task",
    )
    stream.add_argument(
        "--arrivals", required=True, help="folder that the files arrive in"
    )
    stream.add_argument("--files-per-batch", type=int, default=Arrivals.files_per_batch)
    stream.add_argument(
        "--interval",
        help='time between batches, such as "1 minute"; by default, catch up and stop',
    )

    parser = ArgumentParser(prog="siftwell", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(job: Job, *options: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), parents=options, help=job.__doc__
        )
        added.add_argument("--out", required=True, help="folder for the job's output")
        added.set_defaults(job=job)
        return added

    command(catalog, data, pricing).add_argument(
        "--categories-per-shop", type=int, default=CATEGORIES_PER_SHOP
    )
    command(load, data, pricing)
    querying = command(query)
    querying.add_argument("sql", help="a query over books and categories")
    querying.add_argument(
        "--tables", required=True, help="folder of the stored catalog tables"
    )
    querying.add_argument(
        "--integer-flags", action="store_true", help="read booleans as 0 and 1"
    )
    command(import_csv).add_argument(
        "--csv", required=True, help="CSV file or folder, with headers"
    )
    command(explore, passengers)
    command(study, passengers)
    command(score, passengers).add_argument(
        "--model", required=True, help="saved classifier"
    )
    command(index, encoding).add_argument(
        "--documents", required=True, help="folder of doc_*.txt files"
    )
    command(answer, data, desk, encoding)
    command(audit, data, desk, encoding)
    command(follow_pages, stream)
    command(follow_articles, stream)
    command(follow_questions, stream, desk, encoding)
    command(follow_manifests, stream).add_argument(
        "--model", required=True, help="saved classifier"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run its job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("siftwell").setLevel(logging.INFO)
    args.job(build_session(f"siftwell {args.job.__name__}"), args)
