"""Command-line interface for running built-in queries and table maintenance jobs."""

import argparse
import json
import logging
import uuid
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from listenlake.jobs import compaction, fact_table, star_schema
from listenlake.jobs.deliveries import DeliveryTable
from listenlake.jobs.erasure import erase_from_table, erase_users
from listenlake.jobs.gate import ActivityQualityGate, QualityThresholds
from listenlake.jobs.incremental import SessionStore
from listenlake.jobs.loads import CsvSource, run_batch_etl
from listenlake.operators.entities import ARTIST, ENTITIES, SONG
from listenlake.operators.events import standardize_events
from listenlake.plans.index import all_queries
from listenlake.plans.inputs import EVENTS_SETTING, Inputs
from listenlake.session import build_session, overridden
from listenlake.sources.files import read_csv, read_parquet
from listenlake.sources.publishing import publish
from listenlake.sources.tables import SCHEMAS
from listenlake.sources.warehouse import Warehouse, open_warehouse
from listenlake.streaming import jobs as stream_jobs
from listenlake.streaming.etl import LiveTables
from listenlake.streaming.joins import with_hot_users
from listenlake.streaming.messages import TOPICS
from listenlake.streaming.sinks import RunConfig, stream_to_parquet
from listenlake.streaming.sources import read_kafka, read_parquet_stream
from listenlake.streaming.views import VIEWS

_UPDATED_ENTITIES = {entity.plural: entity for entity in (ARTIST, SONG)}

log = logging.getLogger(__name__)


def list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{query.group:<10} {name:<27} {query.purpose}")


def run_query(args: argparse.Namespace) -> None:
    """Run a built-in query and show or write its result."""
    spark = build_session()
    with overridden(spark, {EVENTS_SETTING: args.events} if args.events else {}):
        result = all_queries()[args.name].run(spark, args.data)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        publish(result, args.out)
    else:
        result.show(truncate=False)


def load_exports(args: argparse.Namespace) -> None:
    """Load artist, song and user CSV exports into a warehouse."""
    paths = {entity: getattr(args, entity.plural) for entity in ENTITIES}
    sources = {
        entity: CsvSource(
            path, getattr(args, f"{entity.plural}_schema"), args.multi_line
        )
        for entity, path in paths.items()
        if path
    }
    if not sources:
        raise SystemExit("name at least one of --artists, --songs and --users")
    run_id = args.run_id or uuid.uuid4().hex
    log.info("to resume this run, pass --run-id %s", run_id)
    load_summary = run_batch_etl(
        build_session(),
        sources,
        args.stage,
        _open_warehouse_from_args(args),
        run_id,
        stop_after=args.stop_after,
        fail_on_empty=args.fail_on_empty,
    )
    if load_summary is not None:
        load_summary.show(truncate=False)


def load_deliveries(args: argparse.Namespace) -> None:
    """Upsert one batch of delivered CSV lines, quarantining invalid lines."""
    spark = build_session()
    lines = read_parquet(spark, args.lines, SCHEMAS["csv_lines"])
    for entity in ENTITIES:
        DeliveryTable(spark, entity, args.store).load(args.batch.isoformat(), lines)


def publish_star(args: argparse.Namespace) -> None:
    """Write the listening fact table and publish it with its dimensions."""
    spark = build_session()
    inputs = Inputs(spark, args.data)
    if args.since:
        fact = fact_table.extend_fact(
            inputs.activity, inputs.songs, args.fact, args.since
        )
    else:
        fact = fact_table.write_listening_fact(
            inputs.events_by("user_id"), inputs.songs, args.fact
        )
    dimensions = (inputs.songs, inputs.artists, inputs.users)
    partitions = fact_table.get_fact_partitions(spark, args.fact)
    star_schema.publish_star_schema(
        fact, *dimensions, _open_warehouse_from_args(args), partitions
    )


def gate_activity(args: argparse.Namespace) -> None:
    """Run quality checks per arrival date; publish passing dates and quarantine the rest."""
    spark = build_session()
    thresholds = QualityThresholds(
        *[getattr(args, name) for name in QualityThresholds._fields]
    )
    gate = ActivityQualityGate(spark, args.out, thresholds)
    dates = gate.admit(read_parquet(spark, args.activity, SCHEMAS["user_activity"]))
    report = gate.report()
    report.filter(report.received_date.isin(dates)).orderBy("received_date").show(
        len(dates), False
    )


def merge_activity(args: argparse.Namespace) -> None:
    """Merge one batch of raw activity into the stored events and sessions."""
    spark = build_session()
    batch_df = read_parquet(spark, args.activity, SCHEMAS["user_activity"])
    SessionStore(spark, args.store).apply(args.batch, batch_df)


def erase_activity(args: argparse.Namespace) -> None:
    """Remove the listed users from stored tables and from their earlier versions."""
    if not (args.store or args.tables):
        raise SystemExit("name at least one of --store and --tables")
    spark = build_session()
    users = read_csv(spark, args.users, "user_id bigint")
    if args.store:
        store = SessionStore(spark, args.store)
        for table in (store.events.table, store.table):
            erase_users(table, args.request, users)
    for path in args.tables:
        erase_from_table(path, args.request, users)


def compact_activity(args: argparse.Namespace) -> None:
    """Compact a directory of small activity files, partitioning the output by event date."""
    landed_df = read_parquet(build_session(), args.activity, SCHEMAS["user_activity"])
    compacted_df = compaction.compact_by_event_date(
        landed_df, args.activity, args.out, args.file_mb * 2**20
    )
    compaction.describe_partitions(compacted_df).orderBy("event_date").show(
        truncate=False
    )


def route_messages(args: argparse.Namespace) -> None:
    """Route broker messages to a typed Parquet sink per topic or to a dead-letter sink."""
    stream_jobs.route_topics(
        _read_message_stream(args), args.out, _run(args)
    ).awaitTermination()


def upsert_metadata(args: argparse.Namespace) -> None:
    """Upsert metadata updates from broker messages into the artist or song table."""
    spark = build_session()
    entity = _UPDATED_ENTITIES[args.entity]
    if args.snapshot:
        stream_jobs.MetadataTable(spark, entity, args.out).seed(
            read_parquet(spark, args.snapshot)
        )
    stream_jobs.stream_metadata(
        _read_message_stream(args), entity, args.out, _run(args)
    ).awaitTermination()


def run_live(args: argparse.Namespace) -> None:
    """Stream broker messages into the catalog, event and daily artist summary tables."""
    spark = build_session()
    tables = LiveTables(spark, args.out)
    for name, entity in _UPDATED_ENTITIES.items():
        if snapshot_path := getattr(args, name):
            tables.seed(entity, read_parquet(spark, snapshot_path))
    tables.follow(_read_message_stream(args), _run(args)).awaitTermination()


def follow_activity(args: argparse.Namespace) -> None:
    """Run a streaming query over a directory of incoming activity files."""
    spark = build_session()
    raw_df = read_parquet_stream(spark, args.activity, SCHEMAS["user_activity"])
    if args.result == "sessions":
        query = stream_jobs.summarize_sessions(raw_df, args.out, _run(args))
    elif args.result == "user_state":
        table = stream_jobs.UserStateTable(spark, args.out)
        query = table.follow(standardize_events(raw_df), _run(args))
    else:
        annotated_df = with_hot_users(raw_df, args.busy_users, args.checkpoint)
        query = stream_to_parquet(
            VIEWS[args.result](annotated_df), args.out, _run(args)
        )
    query.awaitTermination()


def _read_message_stream(args: argparse.Namespace) -> DataFrame:
    if args.kafka:
        return read_kafka(build_session(), args.kafka, [topic.name for topic in TOPICS])
    return read_parquet_stream(
        build_session(), args.messages, SCHEMAS["topic_messages"]
    )


def _run(args: argparse.Namespace) -> RunConfig:
    return RunConfig(args.checkpoint, args.every)


def _open_warehouse_from_args(args: argparse.Namespace) -> Warehouse:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return open_warehouse(args.warehouse, properties)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="listenlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    data, activity, warehouse, batch, messages, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    data.add_argument("--data", required=True, help="the folder of the input tables")
    activity.add_argument(
        "--activity", required=True, help="Parquet files of raw activity"
    )
    warehouse.add_argument("--warehouse", required=True, help="a folder or a jdbc: URL")
    warehouse.add_argument(
        "--jdbc-properties", type=Path, help="JSON file with login and options"
    )
    batch.add_argument(
        "--batch", required=True, type=date.fromisoformat, help="the batch's date"
    )
    batch.add_argument("--store", required=True, help="the folder of the stored tables")
    source = messages.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--messages", help="a folder in which Parquet files of messages appear"
    )
    source.add_argument("--kafka", help="bootstrap servers")
    stream.add_argument("--out", required=True, help="the folder of the output")
    stream.add_argument(
        "--checkpoint", required=True, help="a folder for this job alone"
    )
    stream.add_argument("--every", help="keep running at this pace, such as '1 minute'")

    add_command("list", list_queries)

    query = add_command("query", run_query, data)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--events", help="cleaned events, such as the fact table, to start from"
    )
    query.add_argument("--out", help="replace this Parquet folder with the result")
    query.add_argument(
        "--explain", action="store_true", help="print the plan of the last step"
    )

    load = add_command("load", load_exports, warehouse)
    for entity in ENTITIES:
        load.add_argument(f"--{entity.plural}", metavar="CSV")
        load.add_argument(
            f"--{entity.plural}-schema", metavar="DDL", help="its columns and types"
        )
    load.add_argument(
        "--multi-line", action="store_true", help="allow line breaks inside quotes"
    )
    load.add_argument(
        "--stage", required=True, help="the folder for staged and cleaned tables"
    )
    load.add_argument("--run-id", help="resume the run with this id")
    load.add_argument(
        "--stop-after", metavar="STEP", help="pause after, say, songs.transform"
    )
    load.add_argument(
        "--fail-on-empty", action="store_true", help="never load an empty table"
    )

    deliver = add_command("deliver", load_deliveries, batch)
    deliver.add_argument(
        "--lines", required=True, help="Parquet files of delivered lines"
    )

    star = add_command("star", publish_star, data, warehouse)
    star.add_argument(
        "--fact", required=True, help="the folder of the partitioned fact table"
    )
    star.add_argument(
        "--since", type=date.fromisoformat, help="add what arrived from then on"
    )

    gate = add_command("gate", gate_activity, activity)
    gate.add_argument("--out", required=True, help="the folder of the three tables")
    for name, default in QualityThresholds._field_defaults.items():
        option = f"--{name.replace('_', '-')}"
        gate.add_argument(
            option, type=type(default), default=default, help=f"default {default}"
        )

    add_command("merge", merge_activity, activity, batch)

    erase = add_command("erase", erase_activity)
    erase.add_argument(
        "--users", required=True, metavar="CSV", help="with the one column user_id"
    )
    erase.add_argument(
        "--request", required=True, help="a name that no other request has"
    )
    erase.add_argument("--store", help="the folder of the stored events and sessions")
    erase.add_argument(
        "--tables", nargs="+", default=[], help="other tables with a user_id"
    )

    compact = add_command("compact", compact_activity, activity)
    compact.add_argument(
        "--out", required=True, help="replace this folder with the result"
    )
    compact.add_argument(
        "--file-mb", type=int, default=compaction.TARGET_FILE_BYTES // 2**20
    )

    add_command("route", route_messages, messages, stream)

    upsert = add_command("upsert", upsert_metadata, messages, stream)
    upsert.add_argument("entity", choices=_UPDATED_ENTITIES)
    upsert.add_argument("--snapshot", help="a cleaned Parquet table to start from")

    live = add_command("live", run_live, messages, stream)
    for name in _UPDATED_ENTITIES:
        live.add_argument(f"--{name}", help="a cleaned Parquet table to start from")

    follow = add_command("follow", follow_activity, activity, stream)
    follow.add_argument("result", choices=[*VIEWS, "sessions", "user_state"])
    follow.add_argument(
        "--busy-users",
        nargs="+",
        type=int,
        default=[],
        help="accounts that joins should spread",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("listenlake").setLevel(logging.INFO)
    args.action(args)
