"""Command-line interface: one subcommand per job, with the job's paths as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks import schemas
from tillworks.jobs import deliveries, loading, upkeep
from tillworks.jobs.export import ReportExport
from tillworks.jobs.reporting import DEFAULT_CATALOG_DATABASE, Storage, run_reporting
from tillworks.operators.countries import CountryLookup
from tillworks.operators.release_files import blocks_of_file, parse_location_lines
from tillworks.plans.index import all_queries
from tillworks.session import build_session
from tillworks.sources.database import SETTINGS_PREFIX, Database
from tillworks.sources.dataset import Dataset
from tillworks.sources.day_folders import (
    MAX_BYTES_PER_CHANGE,
    MAX_FILES_PER_CHANGE,
    DayFolders,
)
from tillworks.sources.feed import MAX_BYTES_PER_BATCH, read_record_stream
from tillworks.sources.staging import REPLACED
from tillworks.sources.tables import DayTable, Table
from tillworks.sources.text_files import read_lines, read_numbered_lines
from tillworks.streaming import buyers, rankings, runs, totals
from tillworks.streaming.ingest import (
    drop_resent_lines,
    enrich_with_country,
    ingest_landed_lines,
    ingest_with_ledger,
)
from tillworks.streaming.runner import StreamRunner


def _build_country_lookup(data: Dataset) -> CountryLookup:
    return CountryLookup(data.ip_blocks, data.geo_locations)


def _read_feed_runs_stream(data: Dataset) -> DataFrame:
    return read_record_stream(data.spark, data.location("feed_runs"), schemas.FEED_RUNS)


# Maps each streaming job to its start function and a factory for its inputs other than the purchase lines.
STREAMS = {
    "enrich-country": (enrich_with_country, lambda data: [_build_country_lookup(data)]),
    "drop-resent-lines": (drop_resent_lines, lambda data: []),
    "top-categories": (rankings.rank_categories, lambda data: [data.purchases]),
    "top-products": (rankings.rank_products, lambda data: [data.product_catalog]),
    "country-spend": (
        totals.track_country_spend,
        lambda data: [_build_country_lookup(data)],
    ),
    "sliding-sales": (totals.track_sliding_sales, lambda data: []),
    "quality": (totals.monitor_quality, lambda data: [data.product_catalog]),
    "sessions": (buyers.track_sessions, lambda data: []),
    "first-purchases": (buyers.track_first_purchases, lambda data: [data.purchases]),
    "run-completion": (
        runs.track_run_completion,
        lambda data: [_read_feed_runs_stream(data)],
    ),
}


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query on the tables in DATA; write Parquet to OUTPUT, or show the first rows."""
    result_df = all_queries()[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def _database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit(
            f"set {SETTINGS_PREFIX}url to the database that receives the reports"
        )
    return database


def _print_export_summary(exports: Mapping[str, ReportExport]) -> None:
    for name, result in exports.items():
        print(
            f"{name}: {result.exported().count()} rows exported, {result.rejected().count()} rejected"
        )


def report(
    spark: SparkSession,
    landing: str,
    storage: str,
    edition: str,
    lookup: str | None = None,
    blocks: str | None = None,
    locations: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
    catalog_database: str = DEFAULT_CATALOG_DATABASE,
) -> None:
    """Ingest the text files in LANDING, build the reports and export them to the database.

    Countries are resolved from the LOOKUP table written by build-lookup, or from the source files BLOCKS and
    LOCATIONS. The database is configured with spark.tillworks.jdbc.url.
    """
    database = _database(spark)
    if lookup:
        country_lookup = deliveries.stored_lookup(spark, lookup)
    elif blocks and locations:
        locations_df = parse_location_lines(
            read_numbered_lines(spark, locations)
        ).filter(F.col("status") == "loaded")
        country_lookup = CountryLookup(
            blocks_of_file(read_lines(spark, blocks)), locations_df
        )
    else:
        raise SystemExit("give --lookup, or --blocks and --locations")
    store = Storage(spark, storage, catalog_database)
    _print_export_summary(
        run_reporting(
            store,
            landing,
            edition,
            country_lookup,
            database,
            bytes_per_batch=batch_bytes,
        )
    )


def store_edition(
    spark: SparkSession,
    storage: str,
    edition: str,
    lookup: str,
    catalog_database: str = DEFAULT_CATALOG_DATABASE,
) -> None:
    """Store an EDITION of the reports on the purchases in STORAGE, with the LOOKUP that build-lookup stored."""
    Storage(spark, storage, catalog_database).store_edition(
        edition, deliveries.stored_lookup(spark, lookup)
    )


def export(
    spark: SparkSession,
    storage: str,
    edition: str,
    replace: bool = False,
    catalog_database: str = DEFAULT_CATALOG_DATABASE,
) -> None:
    """Append a report EDITION from STORAGE to the database tables, or overwrite their rows if REPLACE is set."""
    _print_export_summary(
        Storage(spark, storage, catalog_database).export_edition(
            edition, _database(spark), replace=replace
        )
    )


def declare(
    spark: SparkSession, storage: str, catalog_database: str = DEFAULT_CATALOG_DATABASE
) -> None:
    """Register the ingested, loaded and attached partitions of STORAGE in the catalog's purchases table."""
    Storage(spark, storage, catalog_database).purchases()


def attach_day(
    spark: SparkSession,
    storage: str,
    day: str,
    location: str,
    catalog_database: str = DEFAULT_CATALOG_DATABASE,
) -> None:
    """Register the text files at any LOCATION as partition DAY of the purchases in STORAGE, without copying them."""
    store = Storage(spark, storage, catalog_database)
    store.warehouse.attach_day(store.day_folders, day, location)


def ingest(
    spark: SparkSession,
    landing: str,
    folders: str,
    interval: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
    ledger: bool = False,
) -> None:
    """Ingest the text files in LANDING into daily partition FOLDERS; keep running if an INTERVAL is given.

    With LEDGER, the output is Parquet with line ids, and each line's batch and folder are recorded.
    """
    ingest_fn = ingest_with_ledger if ledger else ingest_landed_lines
    ingest_fn(spark, landing, folders, interval=interval, bytes_per_batch=batch_bytes)


def compact(
    spark: SparkSession,
    folders: str,
    max_files: int = MAX_FILES_PER_CHANGE,
    max_bytes: int = MAX_BYTES_PER_CHANGE,
) -> None:
    """Compact daily partition FOLDERS with many small files, MAX_FILES and MAX_BYTES at a time."""
    print(
        f"compacted {len(DayFolders(spark, folders).compact(max_files, max_bytes))} folders"
    )


def validate(spark: SparkSession, data: str, target: str) -> None:
    """Split the feed in DATA into valid and quarantined lines in TARGET, and show the failures per rule."""
    dataset = Dataset(spark, data)
    deliveries.validate_feed(dataset.purchase_lines, dataset.product_catalog, target)
    spark.read.parquet(f"{target}/summary").show()


def load_catalog(spark: SparkSession, catalog: str, target: str) -> None:
    """Load the products and categories from the CSV file CATALOG into TARGET."""
    print(f"stored {deliveries.load_catalog(spark, catalog, target).count()} products")


def build_lookup(spark: SparkSession, blocks: str, locations: str, target: str) -> None:
    """Build a lookup table in TARGET from the source text files BLOCKS and LOCATIONS."""
    ranges_df = deliveries.build_lookup(
        read_numbered_lines(spark, blocks),
        read_numbered_lines(spark, locations),
        target,
    )
    print(f"stored {ranges_df.count()} ranges")


def update_locations(
    spark: SparkSession, table: str, locations: str, target: str
) -> None:
    """Upsert the source text file LOCATIONS into the country TABLE, and save the release in TARGET."""
    country_table = Table(spark, table, schemas.GEO_LOCATIONS)
    merged_df = deliveries.upsert_locations(
        country_table, read_numbered_lines(spark, locations), target
    )
    merged_df.groupBy("change_kind").count().show()


def migrate(spark: SparkSession, folders: str, table: str) -> None:
    """Convert daily FOLDERS of purchase dumps into a Parquet TABLE partitioned by day."""
    loading.migrate_day_folders(
        DayFolders(spark, folders), DayTable(spark, table, schemas.PURCHASES)
    )


def load_day(
    spark: SparkSession,
    table: str,
    day: str,
    arrivals: str,
    names_are_reused: bool = False,
) -> None:
    """Append the text files in ARRIVALS to partition DAY of the purchases TABLE.

    Reports read the table at STORAGE/purchases.
    """
    loaded_files = loading.load_day(
        DayTable(spark, table, schemas.PURCHASES), day, arrivals, names_are_reused
    )
    print(f"loaded {len(loaded_files)} files")


def merge(spark: SparkSession, table: str, data: str, quarantine: str) -> None:
    """Insert purchases from the feed in DATA that are not already in the purchases TABLE."""
    loading.merge_feed(
        DayTable(spark, table, schemas.PURCHASES),
        Dataset(spark, data).purchase_lines,
        Table(spark, quarantine, loading.REJECTED_LINES),
    )


def refile(spark: SparkSession, table: str) -> None:
    """Move misplaced rows of the purchases TABLE to their correct date partitions."""
    moves_df = upkeep.repair_partitions(DayTable(spark, table, schemas.PURCHASES))
    print(f"moved {moves_df.agg(F.sum('rows')).first()[0] or 0} rows")


def expire(spark: SparkSession, table: str, archive: str, keep_from: str) -> None:
    """Aggregate partitions of the purchases TABLE older than KEEP_FROM into ARCHIVE, then drop them."""
    purchases = DayTable(spark, table, schemas.PURCHASES)
    expired_days = upkeep.archive_expired_partitions(
        purchases, DayTable(spark, archive, upkeep.ARCHIVED_TOTALS_SCHEMA), keep_from
    )
    print(
        f"dropped {len(expired_days)} days; to erase their files, empty {purchases.path(REPLACED)}"
    )


def update_totals(spark: SparkSession, table: str, data: str, through: str) -> None:
    """Add the feed in DATA to a TABLE of daily product totals, up to and including the complete arrival day THROUGH."""
    product_totals = DayTable(spark, table, upkeep.PRODUCT_TOTALS_SCHEMA)
    dataset = Dataset(spark, data)
    upkeep.initialize_product_totals(product_totals, dataset.purchases)
    print(
        f"added {len(upkeep.update_product_totals(product_totals, dataset.purchase_lines, through))} arrival days"
    )


def stream(
    spark: SparkSession, job: str, data: str, target: str, interval: str | None = None
) -> None:
    """Run a streaming job on the files that appear in the folder DATA/purchase_lines.parquet.

    Its tables and checkpoints lie in TARGET. It keeps running if an INTERVAL is given.
    """
    dataset = Dataset(spark, data)
    start_job, get_extra_inputs = STREAMS[job]
    with StreamRunner(target, interval) as runner:
        lines_df = read_record_stream(
            spark, dataset.location("purchase_lines"), schemas.PURCHASE_LINES
        )
        print(
            f"keeping {start_job(runner, lines_df, *get_extra_inputs(dataset)).location}"
        )


COMMANDS = (
    *(query, report, ingest, compact, stream),
    *(declare, attach_day, store_edition, export),
    *(validate, load_catalog, build_lookup, update_locations),
    *(migrate, load_day, merge, refile, expire, update_totals),
)


def _add_command(subparsers, command: Callable) -> None:
    """Register a subcommand. Parameters with fixed choices become positional arguments; the rest become options."""
    choices = {"name": sorted(all_queries()), "job": sorted(STREAMS)}
    description = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name in choices:
            parser.add_argument(
                name,
                choices=choices[name],
                metavar=name.upper(),
                help="one of: %(choices)s",
            )
        elif default is parameter.empty:
            parser.add_argument(option, required=True)
        elif default is False:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option, default=default, type=int if isinstance(default, int) else str
            )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Purchase analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_command(subparsers, command)
    options = vars(parser.parse_args(argv))
    options.pop("command")(build_session(), **options)
