"""Commands that keep a warehouse of hourly weather and air quality up to date."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from importlib import import_module
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from hourmesh.config import (
    AIR_QUALITY,
    MESH_STEP_DEG,
    SOURCES,
    TIME_ZONE_SETTING,
    WEATHER,
    Settings,
)
from hourmesh.functions.local_time import get_local_time_zone
from hourmesh.geo.boundaries import Boundaries
from hourmesh.geo.labels import Gazetteer
from hourmesh.ingest.responses import Landing
from hourmesh.jobs import combined, extracts, master, publish, setup
from hourmesh.jobs.backfill import DEFAULT_WAVES, Backfill
from hourmesh.learning.forecaster import MAX_LEAD_DAYS, GridForecaster
from hourmesh.schemas import FETCH_RESPONSES_SCHEMA
from hourmesh.session import build_session, materialize
from hourmesh.sources import geojson, postal
from hourmesh.sources.stored import StoredTables
from hourmesh.sources.tables import Tables
from hourmesh.storage.database import Database
from hourmesh.storage.warehouse import Warehouse
from hourmesh.streaming.feeds import read_feed
from hourmesh.streaming.stores import ResponseIntake

_REPORT_PACKAGES = ("analytics", "geo", "ingest", "learning", "plans", "quality")

# Parsers for report arguments, keyed by the parameter's type annotation.
_ARG_PARSERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Sequence[str]": lambda text: text.split(","),
    "Sequence[int]": lambda text: [int(item) for item in text.split(",")],
    "Sequence[float]": lambda text: [float(item) for item in text.split(",")],
}


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the `report` command's query functions by name. Each takes (spark, data_dir)."""
    modules = [
        import_module(f"hourmesh.{package}.queries") for package in _REPORT_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@dataclass(frozen=True)
class _Commands:
    """CLI handlers, one per command. A command fails if any result has status 'failed'."""

    args: argparse.Namespace
    settings: Settings
    tables: Tables
    warehouse: Warehouse

    def init(self) -> None:
        """Create the fact stores if they do not exist."""
        setup.create_stores(self.warehouse)
        if self.args.import_loads:
            setup.import_loads(self.warehouse, self.tables)

    def harden(self) -> None:
        """Validate the stores and record the constraints that pass."""
        self._deliver(setup.harden(self.warehouse))

    def master(self) -> None:
        """Build the location dimension for the configured region."""
        database = self._database()
        grid_df = master.labelled_mesh(self._gazetteer(), self.settings.region)
        master.publish_dimension(
            self.warehouse, self._on_stored_mesh(grid_df, database), database
        )

    def run(self) -> Iterable[combined.LoadResult]:
        """Load trailing history, then forecasts, into the stores, CSV datasets or a database."""
        target = self._database() or self.args.target
        return combined.load_history_and_forecasts(
            *self._job(), self._day(), self._horizons(), target, self.settings
        )

    def all(self) -> Iterable[combined.LoadResult]:
        """Label the requested cells in the location dimension, then load history and forecasts."""
        landing, _ = self._job()
        if self.args.whole_mesh:
            grid_df = master.labelled_mesh(self._gazetteer(), self.settings.region)
        else:
            grid_df = master.labelled_requests(
                self._gazetteer(), landing, self.args.step
            )
        database = self._database()
        grid_df = self._on_stored_mesh(grid_df, database)
        target = database or self.args.target
        return combined.refresh_and_load(
            grid_df, *self._job(), self._day(), self.settings, target
        )

    def daily(self) -> Iterable[extracts.Extract]:
        """Write the trailing history window to CSV outputs."""
        return extracts.extract_trailing_history(
            *self._job(), self._day(), self.settings
        )

    def forecast(self) -> Iterable[extracts.Extract]:
        """Write the forecast horizon to CSV outputs."""
        run_date, horizons = self._day(), self._horizons()
        return extracts.extract_forecasts(
            *self._job(), run_date, horizons, self.settings
        )

    def historical(self) -> Iterable[extracts.Extract]:
        """Write a date range to CSV outputs in monthly chunks, skipping completed chunks."""
        args = self.args
        sources = [
            self.settings.source(name) for name in args.sources
        ] or self.settings.sources
        return extracts.extract_history(
            *self._job(), args.start, args.end, sources, args.chunk_months, args.rewrite
        )

    def backfill(self) -> None:
        """Backfill weather history to Parquet per request batch, skipping completed batches."""
        date_range = (self.args.start, self.args.end)
        source = self.settings.source(WEATHER.name)
        job = Backfill(*self._job(), self.settings.region.name, *date_range, source)
        job.run(self.args.waves)
        self._deliver(job.progress().groupBy("done").count())

    def intake(self) -> None:
        """Incrementally ingest new responses from a landing folder as validated fact rows."""
        spark, args = self.tables.spark, self.args
        responses_df = read_feed(
            spark, args.folder, FETCH_RESPONSES_SCHEMA, args.data_format
        )
        request_dfs = self.tables.requests(), self.tables.request_cells()
        landing = Landing(*request_dfs, responses_df, self.settings.sources)
        job = ResponseIntake(spark, f"{self.warehouse.root}/intake", self.warehouse)
        job.start(landing).awaitTermination()

    def publish(self) -> None:
        """Upsert the dimension and the delivered loads into the configured database."""
        database = publish.get_configured_database(
            self.tables.spark, self.args.database
        )
        self._deliver(publish.publish_loads(database, self.tables, self.settings))

    def predict(self) -> None:
        """Train or refresh the mesh-wide model on the stores, and publish its forecast."""
        store_dfs = [
            self.warehouse.facts(source).read() for source in self.settings.sources
        ]
        root = f"{self.warehouse.root}/forecaster"
        grid_df = self.warehouse.grid_master.read()
        args = self.args
        horizon = max(self.args.days_ahead, MAX_LEAD_DAYS)
        forecaster = GridForecaster(
            root, *store_dfs, grid_df, args.revised_from, args.issue_day, horizon
        )
        forecaster.train()
        self._deliver(forecaster.serve(self.args.days_ahead))

    def unused(self) -> None:
        """List superseded data folders, which may be removed while no job is running."""
        for folder in self.warehouse.unused_folders():
            print(folder)

    def sql(self) -> None:
        """Run SQL over weather, air_quality, grid_master and etl_run_log."""
        self._deliver(self.warehouse.sql(self.args.statement))

    def report(self) -> None:
        """Run a report, audit or plan over the input tables, or over the warehouse."""
        report_fn = discover_reports()[self.args.name]
        tables = self.tables
        parameters = inspect.signature(report_fn).parameters
        kwargs = {"settings": self.settings} if "settings" in parameters else {}
        hints = {
            name: p.annotation.removesuffix(" | None") for name, p in parameters.items()
        }
        parsers = {
            name: _ARG_PARSERS[hint]
            for name, hint in hints.items()
            if hint in _ARG_PARSERS
        }
        for name, _, raw_value in (
            assignment.partition("=") for assignment in self.args.set
        ):
            if name not in parsers:
                raise SystemExit(
                    f"{self.args.name} takes {sorted(parsers)}, not {name!r}"
                )
            kwargs[name] = parsers[name](raw_value)
        if self.args.stored:
            tables = StoredTables(**vars(tables), warehouse=self.warehouse)
        self._deliver(report_fn(tables.spark, tables, **kwargs))

    def _day(self) -> date:
        return self.args.day or datetime.now(ZoneInfo(get_local_time_zone())).date()

    def _database(self) -> Database | None:
        if self.args.target != "database" and not self.args.database:
            return None
        database = publish.get_configured_database(
            self.tables.spark, self.args.database
        )
        database.create_tables(self.settings.sources)
        return database

    def _on_stored_mesh(
        self, grid_df: DataFrame, database: Database | None
    ) -> DataFrame:
        grid_df = materialize(grid_df)
        master.require_same_mesh(self.warehouse.grid_master.read(), grid_df)
        if database is not None:
            master.require_same_mesh(database.grid_master(), grid_df)
        return grid_df

    def _job(self) -> tuple[Landing, Warehouse]:
        return Landing.from_tables(self.tables, self.settings.sources), self.warehouse

    def _horizons(self) -> dict[str, int | None]:
        return {
            WEATHER.name: self.args.weather_days,
            AIR_QUALITY.name: self.args.air_days,
        }

    def _gazetteer(self) -> Gazetteer:
        spark = self.tables.spark
        areas_path = self.args.boundaries
        postal_path = self.args.postal_dump
        areas_df = (
            geojson.read_areas(spark, areas_path)
            if areas_path
            else self.tables.admin_areas()
        )
        lines_df = (
            postal.read_postal_lines(spark, postal_path)
            if postal_path
            else self.tables.postal_lines()
        )
        return Gazetteer(
            Boundaries.from_polygons(areas_df), postal.postal_centroids(lines_df)
        )

    def _deliver(self, result_df: DataFrame) -> None:
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            result_df.show(self.args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hourmesh", description=__doc__)
    parser.add_argument("--data", default="data", help="folder of the input tables")
    parser.add_argument("--data-format", choices=["parquet", "json"], default="parquet")
    parser.add_argument(
        "--warehouse", default="warehouse", help="folder that the jobs write to"
    )
    parser.add_argument("--config", help="TOML file that overrides default settings")
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, NAME=VALUE"
    )
    parser.add_argument("--output", help="write a result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=40, help="rows to print without --output"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    command_parsers = {
        name: subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        for name, method in vars(_Commands).items()
        if not name.startswith("_")
    }

    def add_arg(command_names: str, *flags: str, **kwargs) -> None:
        for name in command_names.split():
            command_parsers[name].add_argument(*flags, **kwargs)

    parse_date = date.fromisoformat
    add_arg(
        "init",
        "--import-loads",
        action="store_true",
        help="fill them from delivered loads",
    )
    add_arg("master all", "--boundaries", help="GeoJSON to use instead of admin_areas")
    add_arg(
        "master all", "--postal-dump", help="tab-separated file instead of postal_lines"
    )
    add_arg(
        "all",
        "--step",
        type=float,
        default=MESH_STEP_DEG,
        help="mesh step of the requests",
    )
    add_arg(
        "all",
        "--whole-mesh",
        action="store_true",
        help="label the region's mesh instead",
    )
    add_arg("run all daily forecast", "--day", type=parse_date, help="default: today")
    add_arg(
        "run forecast", "--weather-days", type=int, help="forecast horizon of weather"
    )
    add_arg(
        "run forecast", "--air-days", type=int, help="forecast horizon of air quality"
    )
    add_arg(
        "run all", "--target", choices=["table", "csv", "database"], default="table"
    )
    add_arg("master", "--target", choices=["table", "database"], default="table")
    add_arg(
        "master run all publish",
        "--database",
        metavar="JDBC_URL",
        help="implies that target",
    )
    add_arg(
        "historical backfill", "start", type=parse_date, help="first day, as YYYY-MM-DD"
    )
    add_arg("historical backfill", "end", type=parse_date, help="last day, included")
    add_arg(
        "historical",
        "--sources",
        nargs="+",
        default=[],
        choices=[s.name for s in SOURCES],
    )
    add_arg("historical", "--chunk-months", type=int, default=1)
    add_arg(
        "historical", "--rewrite", action="store_true", help="also redo finished chunks"
    )
    add_arg(
        "backfill",
        "--waves",
        type=int,
        default=DEFAULT_WAVES,
        help="points of saved progress",
    )
    add_arg("intake", "folder", help="where response files land")
    add_arg(
        "predict",
        "--revised-from",
        type=parse_date,
        help="first day changed since the last training",
    )
    add_arg(
        "predict",
        "--issue-day",
        type=parse_date,
        help="default: the last day of history",
    )
    add_arg("predict", "--days-ahead", type=int, default=3)
    add_arg("sql", "statement")
    add_arg(
        "report",
        "name",
        choices=sorted(discover_reports()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    add_arg(
        "report",
        "--stored",
        action="store_true",
        help="read the warehouse, not the loads",
    )
    add_arg(
        "report", "--set", action="append", default=[], help="an argument, NAME=VALUE"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 on a failed load or extract or a mesh mismatch, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourmesh").setLevel(logging.INFO)
    settings = Settings.from_toml(args.config) if args.config else Settings()
    conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = build_session(conf={TIME_ZONE_SETTING: settings.time_zone} | conf)
    tables = Tables(spark, args.data, args.data_format)
    commands = _Commands(
        args, settings, tables, Warehouse(spark, args.warehouse, settings.sources)
    )
    try:
        results = getattr(commands, args.command)() or []
    except master.MeshChanged as exc:
        logging.getLogger("hourmesh").error(
            "use a new warehouse for another mesh: %s", exc
        )
        return 1
    return int(any(result.status == "failed" for result in results))
