"""Load, inspect, maintain and train on a store of labelled EEG and ECG chunks."""

import sys
import time
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from signalframe.jobs import catalog, erasure, exports, maintenance, readings, signals
from signalframe.jobs.raw_trees import write_routed_annotations
from signalframe.jobs.settings import get_stored_settings, get_stored_width
from signalframe.jobs.waves import MIN_WAVES
from signalframe.operators import integrity, summary, widths
from signalframe.operators.batching import (
    PAGE_SIZE,
    PATIENT_BATCH_SIZE,
    TOKEN_BATCH_SIZE,
)
from signalframe.operators.recordings import SignalSettings
from signalframe.operators.selection import Selection, patients_outside_cohort
from signalframe.schemas import (
    ALL_TABLES,
    BY_PATIENT_STATE_TYPE,
    PREICTAL,
    TRAINING_STATES,
)
from signalframe.session import build_session
from signalframe.sources.delivery import RawTree
from signalframe.sources.filesystem import HadoopFolder
from signalframe.sources.snapshot import Snapshot, Tables
from signalframe.sources.store import Store
from signalframe.sources.views import query_store
from signalframe.streaming.catalog import (
    catalog_headers,
    collect_seizures,
    follow_delivery,
    pair_files,
    track_sessions,
)
from signalframe.streaming.chunks import count_chunks, ingest_arrivals, label_arrivals
from signalframe.streaming.inbox import process_new_files, read_inbox
from signalframe.training import (
    alarms,
    baselines,
    classifier,
    per_patient,
    per_width,
    sequence,
)
from signalframe.training.features import Task, sized
from signalframe.training.model import LinearModel

Job = Callable[[SparkSession, Namespace], DataFrame | None]
Argument = tuple[str, dict]

_COMMAND_REGISTRY: dict[Job, Sequence[Argument]] = {}


def argument(name: str, description: str, **kwargs) -> Argument:
    return name, {"help": description, **kwargs}


def command(*arguments: Argument) -> Callable[[Job], Job]:
    """Register a function as a subcommand, using its name as the command name and its docstring as the help text."""

    def register(job: Job) -> Job:
        _COMMAND_REGISTRY[job] = arguments
        return job

    return register


STORE_ARG = argument("store", "location of the store")
OUTPUT_ARG = argument("output", "new folder to write to")
PATIENTS_ARG = argument("patients", "patient ids", type=int, nargs="*")
PATIENT_FILTER_ARG = argument(
    "--patients", "patient ids; all by default", type=int, nargs="*"
)
DELIVERY_ARGS = (
    argument("--raw", "folder that holds the dataset roots"),
    argument("--roots", "dataset roots, such as /data/inv /data/surf30", nargs="+"),
    argument("--tables", "folder with the file tables, such as header_files.parquet"),
)
HORIZON_ARG = argument("--horizon-sec", "length of the run-up to a seizure", type=int)
SIGNAL_ARGS = (
    HORIZON_ARG,
    argument("--window-sec", "length of a chunk", type=int),
    argument("--rate-hz", "rate to downsample to", type=int),
    argument("--max-faults", "faulty files allowed per patient", type=int),
    argument(
        "--signed", "read the files as signed integers", action=BooleanOptionalAction
    ),
    argument(
        "--allow-rate-drift",
        "accept rates that are no multiple of the target",
        action=BooleanOptionalAction,
    ),
    argument(
        "--wave-bytes",
        "raw bytes to publish at a time; by default a few minutes' worth",
        type=int,
    ),
)
SELECTION_ARGS = (
    argument(
        "--states",
        "seizure states to select",
        type=int,
        nargs="*",
        default=TRAINING_STATES,
    ),
    argument("--types", "signal types to select; all by default", type=int, nargs="*"),
)
TASK_ARGS = (
    *SELECTION_ARGS,
    argument(
        "--epochs",
        "passes, for the models that have them",
        type=int,
        default=classifier.EPOCHS,
    ),
    argument("--positive-state", "the state to predict", type=int, default=PREICTAL),
    argument(
        "--values",
        "values per payload; needed only if the selected chunks have several widths",
        type=int,
    ),
)

REPORTS = {
    "summary": (summary.chunk_summary, "data_chunks", "patients", "datasets"),
    "totals": (summary.chunk_totals, "data_chunks", "patients", "datasets"),
    "catalog": (summary.catalog_summary, "patients", "datasets", "samples", "seizures"),
    "seizures": (summary.seizure_counts, "patients", "seizures"),
    "balance": (summary.class_balance, "data_chunks"),
    "widths": (widths.payload_widths, "data_chunks"),
    "completeness": (integrity.reconcile_chunks, "samples", "data_chunks"),
}
STREAMS = {
    "catalog": (follow_delivery, "header_files", "seizure_lists"),
    "headers": (catalog_headers, "header_files"),
    "seizures": (collect_seizures, "seizure_lists"),
    "pairs": (pair_files, "header_files", "signal_files"),
    "signals": (ingest_arrivals, "signal_files"),
    "sessions": (track_sessions, "samples"),
    "counts": (count_chunks, "data_chunks"),
    "labels": (label_arrivals, "data_chunks", "seizures"),
}
EPOCH_MODELS = {
    "classifier": classifier.train_state_classifier,
    "per-width": per_width.train_width_classifiers,
    "across-patients": classifier.validate_across_patients,
    "focal": baselines.fit_focal_epochs,
    "sequence": sequence.train_token_sequence_model,
}
MODELS = {
    **EPOCH_MODELS,
    "weighted": baselines.fit_weighted_logistic,
    "per-patient": per_patient.train_patient_classifiers,
}


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not HadoopFolder(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist")
    return path


def _open_delivery(spark: SparkSession, args: Namespace) -> Tables:
    if [args.raw, args.roots, args.tables].count(None) != 2:
        raise ValueError("give exactly one of --raw, --roots and --tables")
    if args.roots:
        return RawTree(
            spark, [_require_existing_path(spark, root) for root in args.roots]
        )
    return (RawTree.under if args.raw else Snapshot)(
        spark, _require_existing_path(spark, args.raw or args.tables)
    )


def _settings(args: Namespace, store: Store | None) -> SignalSettings:
    """Apply CLI overrides to the store's settings, or to the defaults if there is no store."""
    overrides = {
        field.name: value
        for field in fields(SignalSettings)
        if (value := getattr(args, field.name)) is not None
    }
    return replace(
        get_stored_settings(store) if store else SignalSettings(), **overrides
    )


def _read_chunks(spark: SparkSession, args: Namespace) -> DataFrame:
    return Store.open(spark, args.store).read("data_chunks")


@command(
    STORE_ARG,
    *DELIVERY_ARGS,
    *SIGNAL_ARGS,
    argument("--reset", "drop the store's tables first", action="store_true"),
)
def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a delivery's catalog and signals, and summarize the store."""
    settings = _settings(args, None if args.reset else Store(spark, args.store))
    return signals.build_store(
        spark,
        _open_delivery(spark, args),
        args.store,
        settings,
        args.reset,
        args.wave_bytes,
    )


@command(STORE_ARG, *DELIVERY_ARGS)
def load_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a delivery's headers and seizure lists into the catalog."""
    delivery = _open_delivery(spark, args)
    return catalog.load_catalog(Store.create(spark, args.store), delivery)


@command(
    STORE_ARG,
    *DELIVERY_ARGS,
    *SIGNAL_ARGS,
    PATIENT_FILTER_ARG,
    argument(
        "--replace", "drop the delivered patients' old chunks", action="store_true"
    ),
    argument(
        "--only-arrived",
        "do not count files that the delivery lacks as faults",
        action="store_true",
    ),
)
def load_signals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the delivered patients' recordings that have no chunks yet."""
    store = Store.open(spark, args.store)
    delivery = _open_delivery(spark, args)
    options = args.replace, args.patients, args.only_arrived, args.wave_bytes
    return signals.load_signals(store, delivery, _settings(args, store), *options)


@command(
    STORE_ARG,
    argument(
        "readings", "Parquet table of sample_id, frame_index, channel_index and reading"
    ),
    argument(
        "--catalog",
        "folder with samples.parquet and the other catalog tables; the store's own by default",
    ),
    argument(
        "--passes",
        "ranges of recordings to sort and publish in turn",
        type=int,
        default=MIN_WAVES,
    ),
    *SIGNAL_ARGS,
)
def load_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest long-format recordings (one row per reading) as chunks."""
    readings_df = spark.read.parquet(_require_existing_path(spark, args.readings))
    settings = _settings(args, Store(spark, args.store))
    catalog_snapshot = (
        Snapshot(spark, _require_existing_path(spark, args.catalog))
        if args.catalog
        else None
    )
    return readings.load_readings(
        readings_df,
        catalog_snapshot,
        args.store,
        settings,
        args.wave_bytes,
        args.passes,
    )


@command(
    STORE_ARG,
    *DELIVERY_ARGS,
    *SIGNAL_ARGS,
    argument("--exclude", "patients to leave out", type=int, nargs="*", default=()),
)
def extend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the catalog rows and signals of a delivery's new patients without modifying existing rows."""
    settings = _settings(args, Store.open(spark, args.store))
    return signals.extend_store(
        spark,
        _open_delivery(spark, args),
        args.store,
        settings,
        args.exclude,
        args.wave_bytes,
    )


@command(
    STORE_ARG,
    *DELIVERY_ARGS,
    argument("--patient-id", "one patient", type=int),
    argument("--list-file", "their list"),
)
def append_seizures(spark: SparkSession, args: Namespace) -> None:
    """Append a delivery's seizure lists, or one patient's list file."""
    seizure_lists_df = (
        _open_delivery(spark, args).read("seizure_lists")
        if args.raw or args.roots or args.tables
        else None
    )
    catalog.append_seizures(
        Store.open(spark, args.store), seizure_lists_df, args.patient_id, args.list_file
    )


@command(
    argument("fetched", "folder that holds the fetched packages"),
    OUTPUT_ARG,
    *DELIVERY_ARGS,
)
def route_annotations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Route separately fetched seizure lists to the matching patient folders of a delivery."""
    fetched_lists_df = RawTree.under(
        spark, _require_existing_path(spark, args.fetched)
    ).read("fetched_lists")
    return write_routed_annotations(
        fetched_lists_df, _open_delivery(spark, args).read("header_files"), args.output
    )


@command(
    STORE_ARG,
    argument("tables", "folder with datasets.parquet and the other four tables"),
)
def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Import a snapshot of five exported tables as the store's tables."""
    snapshot = Snapshot(spark, _require_existing_path(spark, args.tables))
    maintenance.import_tables(Store.create(spark, args.store), snapshot)


@command(
    STORE_ARG,
    argument("name", "which report", nargs="?", choices=REPORTS, default="summary"),
)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report summary counts for the store."""
    report_fn, *table_names = REPORTS[args.name]
    store = Store.open(spark, args.store)
    extra_args = [get_stored_settings(store)] if args.name == "completeness" else []
    return report_fn(*map(store.read, table_names), *extra_args)


@command(STORE_ARG, argument("table", "which table", choices=ALL_TABLES))
def scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a data table or quarantine table from the store."""
    return Store.open(spark, args.store).read(args.table)


@command(
    STORE_ARG,
    argument(
        "query",
        "Spark SQL on the store's tables by name, or - to read it from standard input",
    ),
)
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a query on the store."""
    return query_store(
        spark, args.store, sys.stdin.read() if args.query == "-" else args.query
    )


@command(STORE_ARG)
def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate schemas and report orphaned rows, null keys, duplicates and out-of-range codes."""
    store = Store.open(spark, args.store)
    store.check_schemas()
    return integrity.check_integrity(store)


@command(STORE_ARG, PATIENTS_ARG)
def delete_chunks(spark: SparkSession, args: Namespace) -> None:
    """Delete the patients' chunks and keep their catalog rows."""
    erasure.delete_patient_chunks(Store.open(spark, args.store), args.patients)


@command(STORE_ARG, PATIENTS_ARG)
def erase_patients(spark: SparkSession, args: Namespace) -> None:
    """Delete the patients with their recordings, seizures and chunks."""
    erasure.erase_patients(Store.open(spark, args.store), args.patients)


@command(STORE_ARG, argument("name", "the dataset's exact name"))
def withdraw_dataset(spark: SparkSession, args: Namespace) -> None:
    """Delete a dataset, cascading to its patients and all their data."""
    erasure.delete_dataset(Store.open(spark, args.store), args.name)


@command(
    STORE_ARG,
    argument("cohort", "ids of the patients to keep", type=int, nargs="+"),
    argument("--delete", "also delete their chunks", action="store_true"),
)
def outside_cohort(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the catalogued patients who have chunks but are not in the cohort."""
    store = Store.open(spark, args.store)
    if args.delete:
        return erasure.prune_to_cohort(store, args.cohort)[0]
    return patients_outside_cohort(
        store.read("patients"), store.read("data_chunks"), args.cohort
    )


@command(
    STORE_ARG,
    argument(
        "columns",
        "partition columns, outermost first",
        nargs="*",
        choices=BY_PATIENT_STATE_TYPE,
    ),
)
def repartition(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the chunk table with the given partition columns."""
    maintenance.repartition_chunk_table(Store.open(spark, args.store), args.columns)


@command(STORE_ARG, argument("table", "which table", choices=ALL_TABLES))
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files."""
    maintenance.compact_table(Store.open(spark, args.store), args.table)


@command(STORE_ARG, HORIZON_ARG)
def relabel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the stored seizure states after annotations change."""
    return maintenance.relabel_chunks(Store.open(spark, args.store), args.horizon_sec)


@command(STORE_ARG)
def drop_reruns(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate chunks, keeping the latest record for each window."""
    return maintenance.drop_rerun_chunks(Store.open(spark, args.store))


@command(STORE_ARG)
def trace_legacy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the file, channel and timestamps of legacy chunks, and list the patients for whom this fails."""
    return maintenance.backfill_legacy_chunks(Store.open(spark, args.store))


@command(STORE_ARG, OUTPUT_ARG)
def unmix_legacy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write legacy 64-value chunks with their channels separated, and count those that cannot be repaired."""
    _, rejected_df = maintenance.repair_legacy_chunks(
        Store.open(spark, args.store), args.output
    )
    return rejected_df.groupBy("reason").count()


@command(STORE_ARG)
def obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the files and folders that the store no longer uses, one per line, for purging."""
    for path in Store.open(spark, args.store).obsolete_paths():
        print(path.removeprefix("file:"))


@command(
    STORE_ARG,
    OUTPUT_ARG,
    *SELECTION_ARGS,
    PATIENT_FILTER_ARG,
    argument("--page-size", "examples per page", type=int, default=PAGE_SIZE),
    argument(
        "--batch-size", "examples per mini-batch", type=int, default=PATIENT_BATCH_SIZE
    ),
    argument("--seed", "seed of the page order", type=int, default=0),
)
def export_batches(spark: SparkSession, args: Namespace) -> None:
    """Write each patient's decoded examples in shuffled pages and mini-batches."""
    selection = Selection(args.states, args.types)
    exports.export_patient_batches(
        _read_chunks(spark, args),
        args.output,
        args.patients,
        selection,
        args.page_size,
        args.batch_size,
        args.seed,
    )


@command(
    STORE_ARG,
    OUTPUT_ARG,
    *SELECTION_ARGS,
    argument("--batch-size", "examples per batch", type=int, default=TOKEN_BATCH_SIZE),
)
def export_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write all examples as byte tokens in ordered mini-batches."""
    exports.export_token_batches(
        _read_chunks(spark, args),
        args.output,
        Selection(args.states, args.types),
        args.batch_size,
    )


def _build_task(args: Namespace) -> Task:
    return Task(Selection(args.states, args.types), args.positive_state)


def _build_task_with_width(args: Namespace, store: Store) -> Task:
    """Build the task with the given payload width, defaulting to the unique width of the store or selected chunks."""
    chunks_df = store.read("data_chunks")
    task = replace(
        _build_task(args), n_values=args.values or get_stored_width(store)
    ).sized_for(chunks_df)
    if sized(task.labelled(chunks_df), task.n_values).isEmpty():
        raise ValueError(f"no selected chunk has {task.n_values} values")
    return task


@command(
    STORE_ARG,
    OUTPUT_ARG,
    *TASK_ARGS,
    argument("--model", "what to train", choices=MODELS, default="classifier"),
    argument(
        "--shards",
        "shards that train the sequence model side by side; by default more for more data",
        type=int,
    ),
    argument(
        "--average-every",
        "batches between their averages",
        type=int,
        default=sequence.Schedule.average_every,
    ),
    argument(
        "--batch-size",
        "examples in each of those batches",
        type=int,
        default=sequence.Schedule.batch_size,
    ),
)
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a seizure state classifier."""
    store = Store.open(spark, args.store)
    options = {"epochs": args.epochs} if args.model in EPOCH_MODELS else {}
    if args.model == "sequence":
        task, options["schedule"] = _build_task(args), sequence.Schedule(
            args.shards, args.average_every, args.batch_size
        )
    else:
        task = (
            _build_task(args)
            if args.model == "per-width"
            else _build_task_with_width(args, store)
        )
    return MODELS[args.model](store.read("data_chunks"), args.output, task, **options)


@command(
    STORE_ARG,
    OUTPUT_ARG,
    *TASK_ARGS,
    argument(
        "--threshold",
        "risk above which an alarm is raised",
        type=float,
        default=alarms.AlarmRule.threshold,
    ),
    argument(
        "--quiet-sec",
        "silence after an alarm; the store's horizon by default",
        type=int,
    ),
    argument(
        "--risks",
        "Parquet table of patient_id, chunk_start_ts and risk, in place of training a classifier",
    ),
)
def evaluate_alarms(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate alarms on held-out patients, and report sensitivity and false alarms per hour for each patient."""
    store = Store.open(spark, args.store)
    settings = get_stored_settings(store)
    seizures_df = store.read("seizures")
    quiet_sec = settings.horizon_sec if args.quiet_sec is None else args.quiet_sec
    rule = alarms.AlarmRule(
        args.threshold, quiet_sec, settings.horizon_sec, settings.window_sec
    )
    if args.risks:
        risks_df = spark.read.parquet(_require_existing_path(spark, args.risks)).select(
            "patient_id", "chunk_start_ts", "risk"
        )
        alarms.evaluate_alarms(risks_df, seizures_df, args.output, rule)
    else:
        task = _build_task_with_width(args, store)
        alarms.evaluate_seizure_alarms(
            store.read("data_chunks"), seizures_df, args.output, task, rule, args.epochs
        )
    return spark.read.parquet(f"{args.output}/patients")


@command(STORE_ARG, argument("model", "folder of a saved sequence model"), OUTPUT_ARG)
def score_sequences(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score each chunk with the recurrent network and write its preictal probability."""
    return sequence.write_sequence_scores(
        _read_chunks(spark, args), args.model, args.output
    )


@command(
    STORE_ARG,
    argument("model", "folder of a saved classifier, or of one for each width"),
)
def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a preictal risk score for each recorded second."""
    if HadoopFolder(spark, args.model).exists(per_width.WIDTHS_REPORT_FILE):
        models = per_width.load_width_classifiers(spark, args.model)
        return per_width.score_windows_by_width(_read_chunks(spark, args), models)
    return classifier.score_windows(
        _read_chunks(spark, args), LinearModel.load(spark, args.model)
    )


@command(
    STORE_ARG,
    argument("name", "which job", choices=STREAMS),
    argument("inbox", "folder under which each table's Parquet files land"),
    argument(
        "--tree", "the inbox holds raw dataset roots instead", action="store_true"
    ),
    argument("--once", "stop when all that has arrived is done", action="store_true"),
    argument(
        "--pause-sec", "time between two listings of a tree", type=float, default=60
    ),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job, *table_names = STREAMS[args.name]
    store = Store.create(spark, args.store)
    if not args.tree:
        writer = job(
            *(read_inbox(spark, args.inbox, table_name) for table_name in table_names),
            store,
        )
        (
            writer.trigger(availableNow=True) if args.once else writer
        ).start().awaitTermination()
        return
    process_new_files(
        job, store, _require_existing_path(spark, args.inbox), *table_names
    )
    while not args.once:
        time.sleep(args.pause_sec)
        process_new_files(job, store, args.inbox, *table_names)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="signalframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, arguments in _COMMAND_REGISTRY.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, kwargs in arguments:
            subparser.add_argument(name, **kwargs)
        if job.__annotations__["return"] is DataFrame:
            subparser.add_argument(
                "--save",
                help="write the whole result as Parquet instead of showing its first rows",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    try:
        result_df = args.job(spark, args)
    except (ValueError, LookupError, FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(f"signalframe: {exc}") from exc
    if result_df is not None and args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None:
        result_df.show(100, truncate=80)
    if (
        "store" in args
        and args.job is not obsolete
        and Store.open(spark, args.store).obsolete_paths()
    ):
        print(
            "Files with deleted or replaced rows are still on disk; `obsolete` lists them.",
            file=sys.stderr,
        )
