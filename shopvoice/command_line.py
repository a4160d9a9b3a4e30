"""Command-line interface for running jobs from a shell or scheduler. Each command prints one line of JSON."""

from __future__ import annotations

import json
from argparse import ArgumentParser
from argparse import Namespace as Arguments
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shopvoice.functions.lexicon import ENGLISH_LEXICON, Lexicon
from shopvoice.learning.certainty import TARGET_ERROR_RATE
from shopvoice.models.analysis import ModelEnricher
from shopvoice.models.registry import ModelRegistry
from shopvoice.operators.enrichment import Enricher, WordListEnricher
from shopvoice.operators.outreach import CUSTOMERS_PER_RUN, MIN_NEGATIVE_REVIEWS
from shopvoice.plans import (
    campaign,
    cascade,
    cleaning,
    erasure,
    labelling,
    maintenance,
    refresh,
    reports,
    training,
)
from shopvoice.plans.exports import apply_export
from shopvoice.plans.incremental import (
    apply_change_batch,
    prepare_for_changes,
    flush_backlog,
)
from shopvoice.plans.model_work import CachedEnricher, cached_labeller
from shopvoice.plans.relabelling import relabel_reviews
from shopvoice.schemas import CATEGORIES
from shopvoice.sources.dataset import Dataset
from shopvoice.sources.namespace import SESSION_CATALOG, Namespace
from shopvoice.sources.parquet import PARQUET, for_text_work, read_parquet
from shopvoice.sources.scratch import discard_intermediates
from shopvoice.sources.synthetic import DEFAULT_SEED, DEMO_ORDERS
from shopvoice.streaming.jobs import JOBS, LandingConfig, start_job


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("shopvoice").getOrCreate()
    namespace = Namespace(
        spark, args.namespace, args.location, args.catalog, format=args.format
    )
    print(json.dumps(args.run(namespace, args)))
    discard_intermediates()


def _run_demo(namespace: Namespace, args: Arguments) -> dict:
    return asdict(
        refresh.demo_refresh(namespace, args.size, args.seed, _options(namespace, args))
    )


def _run_refresh(namespace: Namespace, args: Arguments) -> dict:
    orders = read_parquet(namespace.spark, args.orders)
    reviews = read_parquet(namespace.spark, args.reviews)
    return asdict(
        refresh.full_refresh(namespace, orders, reviews, _options(namespace, args))
    )


def _run_refresh_files(namespace: Namespace, args: Arguments) -> dict:
    options = _options(namespace, args)
    return asdict(
        refresh.refresh_from_files(namespace, args.orders, args.reviews, options)
    )


def _run_prepare_changes(namespace: Namespace, _: Arguments) -> dict:
    return {"ranges": prepare_for_changes(namespace)}


def _run_apply_changes(namespace: Namespace, args: Arguments) -> dict:
    change_logs = _read_inputs(namespace, args)
    enricher = _build_enricher(namespace, args)
    return {
        "applied": apply_change_batch(
            namespace, *change_logs, enricher, backlog_share=args.backlog_share
        )
    }


def _run_process_backlog(namespace: Namespace, _: Arguments) -> dict:
    return {"customers": flush_backlog(namespace)}


def _run_apply_export(namespace: Namespace, args: Arguments) -> dict:
    return asdict(
        apply_export(
            namespace, *_read_inputs(namespace, args), _build_enricher(namespace, args)
        )
    )


def _run_reenrich(namespace: Namespace, args: Arguments) -> dict:
    return asdict(
        relabel_reviews(namespace, _build_enricher(namespace, args), expr(args.where))
    )


def _run_check(namespace: Namespace, _: Arguments) -> dict:
    cleaning.reconcile_layers(namespace)
    return {
        "rows": {
            **cleaning.clean_orders(namespace),
            **cleaning.validate_reviews(namespace),
        }
    }


def _run_maintenance(namespace: Namespace, args: Arguments) -> dict:
    return _summarize_maintenance(
        namespace, maintenance.maintain(namespace, args.rows_per_file)
    )


def _run_erasure(namespace: Namespace, args: Arguments) -> dict:
    return _summarize_maintenance(
        namespace,
        erasure.erase_customers(
            namespace, read_parquet(namespace.spark, args.customers)
        ),
    )


def _summarize_maintenance(namespace: Namespace, report: DataFrame) -> dict:
    pending_deletes = maintenance.left_to_delete(namespace)
    return {
        "tables": _collect_as_dicts(report),
        "complete": not pending_deletes,
        "to_expire": pending_deletes,
    }


def _run_outreach(namespace: Namespace, args: Arguments) -> dict:
    model = ModelRegistry.from_session(namespace.spark).get(args.model)
    return {"drafts": campaign.run_outreach(namespace, args.day, model)}


def _run_report(namespace: Namespace, args: Arguments) -> dict:
    return {"rows": reports.build_reports(namespace, args.only or reports.REPORTS)}


def _stream(namespace: Namespace, args: Arguments) -> dict:
    landing_config = LandingConfig(
        namespace, args.orders, args.reviews, _build_enricher(namespace, args)
    )
    query = start_job(args.job, landing_config, args.every, args.backlog_share)
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress.batchId}


def _run_train(namespace: Namespace, args: Arguments) -> dict:
    labelled_df = _read_labels(namespace, args)
    accuracy = {}
    for task in training.TASKS:
        training.evaluate_classifier(
            namespace,
            labelled_df,
            task,
            training.train_classifier(namespace, labelled_df, task),
        )
        accuracy[task] = dict(
            namespace.read(training.accuracy_table_name(task))
            .select("actual", "accuracy")
            .collect()
        )
    return {"accuracy": accuracy}


def _run_categorize(namespace: Namespace, args: Arguments) -> dict:
    labelling.classify_by_names(namespace, args.names, _read_labels(namespace, args))
    return _summarize_labels(namespace, args, labelling.NAMED_CATEGORIES, "category")


def _run_train_sentiment(namespace: Namespace, args: Arguments) -> dict:
    labelling.teach_sentiment(
        namespace, _load_lexicon(namespace, args), _read_labels(namespace, args)
    )
    return _summarize_labels(namespace, args, labelling.TAUGHT_SENTIMENTS, "sentiment")


def _run_cascade(namespace: Namespace, args: Arguments) -> dict:
    registry = ModelRegistry.from_session(namespace.spark)
    model_name = args.model or registry.default_name
    labeller = cached_labeller(
        namespace,
        ModelEnricher(registry.language_model(model_name), strict=False).label,
        model_name,
    )
    cascade.label_in_cascade(
        namespace, _read_labels(namespace, args), labeller, args.error_target
    )
    return {"tasks": _collect_as_dicts(namespace.read(cascade.CASCADE_SAVINGS))}


def _summarize_labels(
    namespace: Namespace, args: Arguments, table: str, task: str
) -> dict:
    agreement = (
        _collect_as_dicts(namespace.read(labelling.agreement_table(table)))
        if args.labels
        else None
    )
    return {
        "reviews": dict(namespace.read(table).groupBy(task).count().dropna().collect()),
        "agreement": agreement,
    }


def _collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def _read_inputs(namespace: Namespace, args: Arguments) -> list[DataFrame | None]:
    return [
        read_parquet(namespace.spark, path) if path else None
        for path in (args.orders, args.reviews)
    ]


def _read_labels(namespace: Namespace, args: Arguments) -> DataFrame | None:
    return (
        for_text_work(read_parquet(namespace.spark, args.labels))
        if args.labels
        else None
    )


def _load_lexicon(namespace: Namespace, args: Arguments) -> Lexicon:
    return (
        Dataset(namespace.spark, args.words).lexicon()
        if args.words
        else ENGLISH_LEXICON
    )


def _options(namespace: Namespace, args: Arguments) -> refresh.RefreshOptions:
    return refresh.RefreshOptions(
        enrich=_build_enricher(namespace, args),
        draft_model=ModelRegistry.from_session(namespace.spark).get(args.model),
        min_negative=args.min_negative,
        draft_limit=None if args.draft_all else args.draft_limit,
        overwrite_schema=args.overwrite_schema,
        run_id=args.run_id,
    )


def _build_enricher(namespace: Namespace, args: Arguments) -> Enricher:
    if args.enrich_with == "trained":
        return training.load_learned_enricher(namespace)
    if args.enrich_with == "model":
        registry = ModelRegistry.from_session(namespace.spark)
        model_name = args.model or registry.default_name
        enricher = ModelEnricher(registry.language_model(model_name))
        return (
            enricher
            if args.run is _stream
            else CachedEnricher.for_model(namespace, enricher, model_name)
        )
    if args.enrich_with == "words":
        return WordListEnricher(_load_lexicon(namespace, args))
    if args.run not in (_stream, _run_apply_changes, _run_apply_export):
        # Defer training until the enrichment step, when the refresh has already written the reviews to train on.
        return lambda reviews: labelling.teach_enricher(
            namespace, _load_lexicon(namespace, args)
        )(reviews)
    self_trained_enricher = labelling.taught_enricher(namespace)
    return (
        self_trained_enricher.row_by_row()
        if args.run is _stream
        else self_trained_enricher
    )


def _build_parser() -> ArgumentParser:
    target_options = ArgumentParser(add_help=False)
    target_options.add_argument(
        "namespace", help="the catalog schema that holds the tables; created if missing"
    )
    target_options.add_argument(
        "--catalog",
        default=SESSION_CATALOG,
        help="a catalog that the session already knows",
    )
    target_options.add_argument(
        "--location", help="its folder; by default the catalog chooses"
    )
    target_options.add_argument(
        "--format",
        default=PARQUET,
        help="the storage format of the tables that are written",
    )

    enrich_options = ArgumentParser(add_help=False, parents=[target_options])
    enrich_options.add_argument(
        "--enrich-with",
        choices=["words", "self-taught", "trained", "model"],
        default="words",
    )
    enrich_options.add_argument(
        "--words",
        help="a folder with sentiment_words.parquet and category_cues.parquet",
    )
    enrich_options.add_argument(
        "--model", help="the text model's name; by default the session's"
    )

    refresh_options = ArgumentParser(add_help=False, parents=[enrich_options])
    refresh_options.add_argument(
        "--min-negative", type=int, default=MIN_NEGATIVE_REVIEWS
    )
    refresh_options.add_argument("--draft-limit", type=int, default=CUSTOMERS_PER_RUN)
    refresh_options.add_argument(
        "--draft-all",
        action="store_true",
        help="draft an email to everyone who qualifies",
    )
    refresh_options.add_argument(
        "--overwrite-schema",
        action="store_true",
        help="allow a column to change its type",
    )
    refresh_options.add_argument(
        "--run-id", help="give the same id again to finish a run that stopped"
    )

    parser = ArgumentParser(
        prog="shopvoice", description="Customer and review analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, parent: ArgumentParser, description: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[parent], help=description, description=description
        )
        subparser.set_defaults(run=handler)
        return subparser

    demo_cmd = add_command(
        "demo",
        _run_demo,
        refresh_options,
        "build every layer from made-up orders and reviews",
    )
    demo_cmd.add_argument(
        "--size", type=int, default=DEMO_ORDERS, help="the number of orders"
    )
    demo_cmd.add_argument("--seed", type=int, default=DEFAULT_SEED)

    refresh_cmd = add_command(
        "refresh",
        _run_refresh,
        refresh_options,
        "build every layer from Parquet orders and reviews",
    )
    refresh_files_cmd = add_command(
        "refresh-files",
        _run_refresh_files,
        refresh_options,
        "build every layer from CSV orders and JSON reviews",
    )
    changes_cmd = add_command(
        "apply-changes",
        _run_apply_changes,
        enrich_options,
        "merge Parquet change logs into the layers",
    )
    export_cmd = add_command(
        "apply-export",
        _run_apply_export,
        enrich_options,
        "update the layers where a full Parquet export differs",
    )
    stream_cmd = add_command(
        "stream",
        _stream,
        enrich_options,
        "keep a table current from the files that land in a folder",
    )
    stream_cmd.add_argument(
        "--job",
        required=True,
        choices=JOBS,
        help="the *-lines jobs read text, the others Parquet",
    )
    stream_cmd.add_argument(
        "--every",
        help='such as "1 minute"; without it the job stops once it has caught up',
    )
    for cmd in (refresh_cmd, refresh_files_cmd, changes_cmd, export_cmd, stream_cmd):
        cmd.add_argument(
            "--orders", required=cmd in (refresh_cmd, refresh_files_cmd), metavar="PATH"
        )
        cmd.add_argument(
            "--reviews",
            required=cmd in (refresh_cmd, refresh_files_cmd),
            metavar="PATH",
        )
    for cmd in (changes_cmd, stream_cmd):
        backlog_help = "leave silver and gold until this many differences per customer are waiting, such as 0.25"
        cmd.add_argument("--backlog-share", type=float, default=0.0, help=backlog_help)

    reenrich_cmd = add_command(
        "enrich-again",
        _run_reenrich,
        enrich_options,
        "give stored reviews new answers and update gold",
    )
    reenrich_cmd.add_argument(
        "--where",
        default="true",
        help='a SQL condition on the enriched reviews: "sentiment IS NULL"',
    )
    outreach_cmd = add_command(
        "outreach",
        _run_outreach,
        target_options,
        "draft emails about the complaints that had none yet",
    )
    outreach_cmd.add_argument(
        "--day", type=date.fromisoformat, default=date.today(), help="by default today"
    )
    outreach_cmd.add_argument(
        "--model", help="the text model's name; by default the session's"
    )
    report_cmd = add_command(
        "report",
        _run_report,
        target_options,
        "build the report tables from the stored layers",
    )
    report_cmd.add_argument("--only", nargs="+", choices=reports.REPORTS)
    add_command(
        "prepare-changes",
        _run_prepare_changes,
        target_options,
        "after a refresh, make the first batch of changes cheap too",
    )
    add_command(
        "settle",
        _run_process_backlog,
        target_options,
        "write the backlog of differences into silver and gold",
    )
    add_command(
        "check",
        _run_check,
        target_options,
        "reconcile gold with bronze and set doubtful rows aside",
    )
    maintain_cmd = add_command(
        "maintain",
        _run_maintenance,
        target_options,
        "compact every table and list the folders to expire",
    )
    maintain_cmd.add_argument(
        "--rows-per-file", type=int, default=maintenance.ROWS_PER_FILE
    )
    erase_cmd = add_command(
        "erase",
        _run_erasure,
        target_options,
        "remove customers from every table and list the folders to expire",
    )
    erase_cmd.add_argument(
        "--customers",
        required=True,
        metavar="PATH",
        help="Parquet with a customer_id column",
    )
    train_cmd = add_command(
        "train",
        _run_train,
        target_options,
        "learn sentiment and category from labelled reviews",
    )
    categorize_cmd = add_command(
        "categorize",
        _run_categorize,
        target_options,
        "sort the reviews into categories that you only name",
    )
    categorize_cmd.add_argument("--names", nargs="+", default=CATEGORIES)
    sentiment_cmd = add_command(
        "teach-sentiment",
        _run_train_sentiment,
        target_options,
        "learn sentiment from a word list and the reviews",
    )
    sentiment_cmd.add_argument(
        "--words",
        help="a folder with sentiment_words.parquet and category_cues.parquet",
    )
    cascade_cmd = add_command(
        "cascade",
        _run_cascade,
        target_options,
        "label locally, and ask the text model only about uncertain reviews",
    )
    cascade_cmd.add_argument("--error-target", type=float, default=TARGET_ERROR_RATE)
    cascade_cmd.add_argument(
        "--model", help="the text model's name; by default the session's"
    )
    for cmd in (train_cmd, categorize_cmd, sentiment_cmd, cascade_cmd):
        cmd.add_argument(
            "--labels",
            required=cmd in (train_cmd, cascade_cmd),
            metavar="PATH",
            help="judged reviews",
        )
    return parser
