"""The full batch pipeline, from the four feeds to staging, marts and warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offblock.concurrency import run_concurrently
from offblock.operators.frames import union_all
from offblock.quality import staging as checks
from offblock.sources import feeds
from offblock.sources.files import Location
from offblock.sources.tables import Store, Table
from offblock.staging.airports import ingest_airports
from offblock.staging.cancellations import ingest_cancellations
from offblock.staging.enrichment import enrich_flights
from offblock.staging.flights import ingest_flights
from offblock.staging.schema import (
    STAGING_TABLES,
    STG_AIRPORTS,
    STG_FLIGHTS,
    STG_FLIGHTS_ENRICHED,
    STG_FLIGHTS_FLAGGED,
    STG_WEATHER,
)
from offblock.staging.weather import ingest_weather
from offblock.warehouse.load import load_warehouse
from offblock.warehouse.marts import CANCELLATION_MART, DELAY_MART, build_daily_marts
from offblock.warehouse.schema import STAR_TABLES

log = logging.getLogger(__name__)

# Phases in execution order. Stages in a phase depend only on earlier phases and run concurrently.
PHASES = (
    ("flights", "airports", "weather"),
    ("cancellations",),
    ("enrich",),
    ("warehouse", "marts", "quality"),
)
STAGE_NAMES = tuple(name for phase in PHASES for name in phase)
_MARTS = (DELAY_MART, CANCELLATION_MART)
_QUALITY_REPORTS = (checks.FLIGHT_CHECKS, checks.COLUMN_CHECKS)


@dataclass(frozen=True)
class _Stage:
    run: Callable[[], object]
    store: Store
    outputs: tuple[Table, ...]


class Rebuild:
    """Builds ``staging``, ``marts`` and ``warehouse`` under ``output`` from the feed files.

    ``sources`` maps each feed name to its path. A completed stage writes a marker with a
    fingerprint of the input file paths, sizes and modification times, so an interrupted run can
    resume. A new delivery or different read ``options`` trigger a full rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, str],
        output: str,
        allow_empty: bool = False,
        options: feeds.ReadOptions = feeds.ReadOptions(),
    ):
        self.spark = spark
        self.options = options
        self._deliveries: dict[str, DataFrame] = {}
        self.sources = {feed: str(sources[feed.name]) for feed in feeds.FEEDS}
        root = Location(spark, str(output))
        self._progress = root / "_progress"
        self.staging = staging = Store(spark, root / "staging")
        self.marts = marts = Store(spark, root / "marts")
        self.warehouse = warehouse = Store(spark, root / "warehouse")
        self._stages = {
            "flights": self._ingest(ingest_flights, feeds.FLIGHTS, STG_FLIGHTS),
            "airports": self._ingest(ingest_airports, feeds.AIRPORTS, STG_AIRPORTS),
            "weather": self._ingest(ingest_weather, feeds.WEATHER, STG_WEATHER),
            "cancellations": self._ingest(
                ingest_cancellations, feeds.CANCELLATIONS, STG_FLIGHTS_FLAGGED
            ),
            "enrich": _Stage(
                partial(enrich_flights, staging), staging, (STG_FLIGHTS_ENRICHED,)
            ),
            "quality": _Stage(self._check_staging, staging, _QUALITY_REPORTS),
            "marts": _Stage(partial(build_daily_marts, staging, marts), marts, _MARTS),
            "warehouse": _Stage(
                partial(load_warehouse, staging, warehouse, allow_empty),
                warehouse,
                STAR_TABLES,
            ),
        }

    def run(self) -> list[str]:
        """Run the pending stages and return their names. Invalid inputs fail before any write."""
        fingerprint, pending = self._digest(), []
        for phase in PHASES:
            pending += [
                name
                for name in phase
                if pending or not self._is_finished(name, fingerprint)
            ]
        self._open_feeds(pending)
        for phase in PHASES:
            names = [name for name in phase if name in pending]
            for name in names:
                self._reopen(name)
            run_concurrently(
                self.spark,
                *(partial(self._finish, name, fingerprint) for name in names),
            )
        return pending

    def run_stage(self, name: str) -> None:
        """Run one stage even if it is already complete, invalidating all later phases."""
        if name not in STAGE_NAMES:
            raise ValueError(
                f"Unknown stage {name!r}; the stages are {', '.join(STAGE_NAMES)}."
            )
        fingerprint = self._digest()
        self._open_feeds([name])
        self._reopen(name)
        self._finish(name, fingerprint)

    def row_counts(self) -> DataFrame:
        """Return the row count of each staging, mart and warehouse table."""
        tables_by_store = {
            self.staging: STAGING_TABLES,
            self.marts: _MARTS,
            self.warehouse: STAR_TABLES,
        }
        return union_all(
            store.read(table).selectExpr(
                f"'{table.name}' AS table_name", "count(*) AS row_count"
            )
            for store, tables in tables_by_store.items()
            for table in tables
        )

    def _ingest(
        self, job: Callable[[DataFrame, Store], object], feed: feeds.Feed, output: Table
    ) -> _Stage:
        def run() -> None:
            job(self._deliveries[feed.name], self.staging)

        return _Stage(run, self.staging, (output,))

    def _check_staging(self) -> None:
        checks.check_staged_flights(self.staging)
        checks.check_staged_columns(self.staging)

    def _open_feeds(self, stages: list[str]) -> None:
        """Validate columns and quoting in the feeds for ``stages``, and retain their DataFrames."""
        required_feeds = [feed for feed in self.sources if feed.name in stages]
        readers = (
            partial(self.options.read, self.spark, f, self.sources[f])
            for f in required_feeds
        )
        self._deliveries = dict(
            zip(
                (f.name for f in required_feeds), run_concurrently(self.spark, *readers)
            )
        )

    def _digest(self) -> str:
        """Fingerprint the inputs from file metadata and read options. Fails on a missing feed."""
        for feed, path in self.sources.items():
            feeds.first_file(feed, Location(self.spark, path))
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        digest_expr = (
            "count(*) || ':' || bit_xor(xxhash64(path, length, modificationTime))"
        )
        files_digest = (
            reader.load(list(self.sources.values())).selectExpr(digest_expr).first()[0]
        )
        return f"{files_digest} {self.options}"

    def _is_finished(self, name: str, fingerprint: str) -> bool:
        stage = self._stages[name]
        marker_matches = (self._progress / name).read_text() == fingerprint
        return marker_matches and all(stage.store.has(table) for table in stage.outputs)

    def _reopen(self, name: str) -> None:
        phase_index = next(index for index, names in enumerate(PHASES) if name in names)
        for stale_stage in (
            name,
            *(
                downstream
                for names in PHASES[phase_index + 1 :]
                for downstream in names
            ),
        ):
            marker = self._progress / stale_stage
            if marker.exists():
                marker.write_text("")

    def _finish(self, name: str, fingerprint: str) -> None:
        log.info("Running stage %s", name)
        self._stages[name].run()
        (self._progress / name).write_text(fingerprint)
