"""The delivery pipeline: raw files to stores to reports, restartable step by step.

One delivery runs these steps in order, each recorded in the warehouse when
it completes, so a restart skips finished steps:

1. ``load_airports``   -- replace the airports table from the airport file;
2. ``extract``         -- validate and normalize booking lines into staging,
   and set rejected lines aside in quarantine;
3. ``load_flights``    -- enrich staged flights and upsert the flight store;
4. ``load_passengers`` -- upsert the passenger store;
5. ``load_history``    -- add new status events as this delivery's batch;
6. ``reports``         -- write both reports as single CSV files;
7. ``archive``         -- move the delivered files to the archive.

A missing or empty input skips the steps that depend on it; the reports
still run over the unchanged stores.  Each delivery stages into a folder of
its own, and what it adds to a store is one batch under its id.  So a step that is run again
after a stop, even with other deliveries in between, neither loads a row twice
nor loses one.
"""

from __future__ import annotations

import json
import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import normalize
from aerolake.plans import delivery as steps
from aerolake.plans.legs import LegOptions, confirmed_legs
from aerolake.plans.reports import (
    COUNTRY_KEYS,
    WEEKDAY_SEASON_KEYS,
    combine_partials,
    finish,
    weekday_season_report,
)
from aerolake.sources.airports import airport_by_iata, airports_from_lines
from aerolake.sources.bookings import classify_lines, events_of, without_valid_text
from aerolake.sources.keyed_store import KeyedStore
from aerolake.sources.sinks import report_order, write_quarantine, write_report_csv, write_staging
from aerolake.sources.warehouse import Warehouse

AIRPORTS = "airports"
FLIGHTS = "flights"
PASSENGERS = "passengers"

STEPS = [
    "load_airports",
    "extract",
    "load_flights",
    "load_passengers",
    "load_history",
    "reports",
    "archive",
]


@dataclass
class Delivery:
    """One delivery: its id, booking lines, airport file lines and files to archive.

    ``booking_lines`` has ``file_name, line_no, received_at, value``;
    ``airport_lines`` has ``line_no, line``.  Either may be None when the
    delivery lacks it.  ``files`` are the delivered paths archived at the end,
    by default the files that both inputs are read from.
    """

    run_id: str
    booking_lines: DataFrame | None
    airport_lines: DataFrame | None = None
    files: list[str] = field(default_factory=list)
    archive_dir: str | None = None


@dataclass
class RunResult:
    steps_run: list[str]
    steps_skipped: list[str]
    rejected_lines: int = 0
    empty_delivery: bool = False
    incremental_reports: bool = False


def load_airports(wh: Warehouse, airport_lines: DataFrame | None) -> bool:
    """Replace the airports table; a missing or empty file leaves it unchanged."""
    if airport_lines is None:
        return False
    airports = airports_from_lines(airport_lines)
    if airports.isEmpty():
        return False
    wh.publish(AIRPORTS, airports)
    return True


STAGED_PASSENGERS = "passengers"
STAGED_FLIGHTS = "flights"
STAGED_EVENTS = "status_events"


def staged(wh: Warehouse, run_id: str, entity: str) -> str:
    """Where a delivery's staged rows lie."""
    return wh.path("staging", run_id, entity)


def extract(wh: Warehouse, d: Delivery) -> tuple[bool, int]:
    """Write staging and quarantine; returns (has valid events, rejected lines).

    The delivery is parsed once: the classified lines are persisted and feed
    quarantine and all three staged entities, then released.
    """
    if d.booking_lines is None:
        return False, 0
    classified = without_valid_text(classify_lines(d.booking_lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = classified.agg(
            F.count_if(F.col("reason").isNull()).alias("valid"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        ).first()
        rejected = counts["rejected"]
        if rejected:
            write_quarantine(
                classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason"),
                wh.path("quarantine", d.run_id),
            )
        if counts["valid"] == 0:
            return False, rejected
        events = events_of(classified)
        write_staging(normalize.staged_passengers(events), staged(wh, d.run_id, STAGED_PASSENGERS))
        write_staging(normalize.staged_flights(events), staged(wh, d.run_id, STAGED_FLIGHTS))
        write_staging(normalize.staged_status_events(events), staged(wh, d.run_id, STAGED_EVENTS))
        return True, rejected
    finally:
        classified.unpersist()


def flight_store(wh: Warehouse) -> KeyedStore:
    return KeyedStore(wh, FLIGHTS, "flight_id")


def passenger_store(wh: Warehouse) -> KeyedStore:
    return KeyedStore(wh, PASSENGERS, "uci")


def load_flights(wh: Warehouse, run_id: str) -> None:
    """Enrich staged flights from the current airports and upsert the flight store."""
    batch = wh.spark.read.parquet(staged(wh, run_id, STAGED_FLIGHTS))
    airports = wh.read(AIRPORTS)
    if airports is None:
        raise RuntimeError("no airports table; load the airport file first")
    flight_store(wh).upsert(run_id, steps.enrich_with_airports_of(batch, airport_by_iata(airports)))


def load_passengers(wh: Warehouse, run_id: str) -> None:
    """Upsert staged passengers into the passenger store."""
    passenger_store(wh).upsert(run_id, wh.spark.read.parquet(staged(wh, run_id, STAGED_PASSENGERS)))


def load_history(wh: Warehouse, run_id: str) -> None:
    """Add this delivery's new status events as history batch ``run_id``.

    The anti join reads the history without this delivery's own batch, so a
    rerun after a stopped write gives the same batch again.  A batch that was
    merged by a compaction since is not added a second time.
    """
    if wh.merged_into_history(run_id):
        return
    batch = wh.spark.read.parquet(staged(wh, run_id, STAGED_EVENTS))
    stored = wh.read_history(exclude_batch=run_id)
    if stored is None:
        fresh = batch
    else:
        fresh = steps.new_status_events(stored, batch)
    wh.append_history(run_id, fresh)


def current_stores(wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    history = wh.read_history()
    flights = flight_store(wh).read()
    passengers = passenger_store(wh).read()
    if history is None or flights is None or passengers is None:
        raise RuntimeError("stores are missing; load a delivery first")
    return history.drop("event_date"), flights, passengers


REPORT_STATE = "report_state"


def _stores_signature(wh: Warehouse, options: LegOptions, before: str | None = None) -> str:
    """What a report state is computed from: the loads in each store and the options.

    With ``before``, the stores as they were before that run.
    """
    return json.dumps({
        "flights": flight_store(wh).signature(before),
        "passengers": passenger_store(wh).signature(before),
        "history": sorted(b for b in wh.loaded_into_history() if b != before),
        "options": repr(options),
    })


def _saved_state(wh: Warehouse, signature: str) -> DataFrame | None:
    """The newest saved report state, if it was computed from exactly these stores."""
    versions = wh.versions(REPORT_STATE)
    if not versions:
        return None
    path = wh.path(REPORT_STATE, f"v={versions[-1]}")
    if wh.read_text(f"{path}/_STORES") != signature:
        return None
    return wh.spark.read.parquet(path)


def _report_state(wh: Warehouse, run_id: str | None, options: LegOptions) -> tuple[DataFrame, bool]:
    """Per-group sums for the weekday-and-season report over the current stores.

    When the state saved by the previous delivery was computed from exactly
    the stores this delivery started from, only the pairs the delivery can
    change are recomputed (see ``maintenance.refresh_report_state``);
    otherwise the state is computed in full.
    """
    from aerolake.plans.maintenance import affected_pairs, refresh_report_state
    from aerolake.plans.reports import report_partials

    history, flights, passengers = current_stores(wh)
    loaded = run_id is not None and wh.has_history_batch(run_id) and all(store(wh).pending(run_id) for store in (flight_store, passenger_store))
    saved = _saved_state(wh, _stores_signature(wh, options, run_id)) if loaded else None
    if saved is None:
        return report_partials(confirmed_legs(history, flights, passengers, options), WEEKDAY_SEASON_KEYS), False
    old_stores = (
        wh.read_history(exclude_batch=run_id).drop("event_date"),
        flight_store(wh).read(before=run_id),
        passenger_store(wh).read(before=run_id),
    )
    staged_flights = wh.spark.read.parquet(staged(wh, run_id, STAGED_FLIGHTS))
    staged_passengers = wh.spark.read.parquet(staged(wh, run_id, STAGED_PASSENGERS))
    staged_events = wh.spark.read.parquet(staged(wh, run_id, STAGED_EVENTS))
    affected = affected_pairs(history, staged_events, staged_flights, staged_passengers)
    return refresh_report_state(saved, old_stores, (history, flights, passengers), affected, options), True


def write_reports(wh: Warehouse, options: LegOptions, run_id: str | None = None) -> bool:
    """Write both reports; returns True when the state was refreshed incrementally.

    Both come from one state, which is kept while the stores stay as they are.
    """
    signature = _stores_signature(wh, options)
    state, incremental = _saved_state(wh, signature), False
    if state is None:
        fresh, incremental = _report_state(wh, run_id, options)
        target = wh.publish(REPORT_STATE, fresh)
        wh.write_text(f"{target}/_STORES", signature)
        state = wh.spark.read.parquet(target)
    weekly = finish(state, WEEKDAY_SEASON_KEYS)
    # Sums per weekday and season add up to those per country.
    countries = finish(state.groupBy(*COUNTRY_KEYS).agg(*combine_partials()), COUNTRY_KEYS)
    write_report_csv(weekly, wh.path("reports", "country_weekday_season"), report_order(WEEKDAY_SEASON_KEYS))
    write_report_csv(countries, wh.path("reports", "country_demographics"), report_order(COUNTRY_KEYS))
    return incremental


def delivered_files(delivery: Delivery) -> list[str]:
    """The files to archive: those named, or else those the inputs are read from."""
    inputs = (delivery.booking_lines, delivery.airport_lines)
    return delivery.files or sorted({f for df in inputs if df is not None for f in df.inputFiles()})


def archive_delivery(wh: Warehouse, delivery: Delivery) -> None:
    """Move a delivery's files to a folder of its own, since names repeat from day to day.

    The folder that the files' paths are relative to is noted first, so that a
    resumed run, which finds only the files left, gives them the same paths.
    """
    files = delivered_files(delivery) if delivery.archive_dir else []
    if not files:
        return
    note = wh.path("runs", delivery.run_id, "archive.root")
    if wh.read_text(note) is None:
        wh.write_text(note, posixpath.commonpath([posixpath.dirname(f) for f in files]))
    archive(wh, files, f"{delivery.archive_dir.rstrip('/')}/{delivery.run_id}", wh.read_text(note))


def archive(wh: Warehouse, files: list[str], archive_dir: str | None, root: str | None = None) -> int:
    """Move delivered files into the archive folder; returns how many moved.

    Files keep their path below ``root``, by default their common parent
    folder.  A file that an earlier, stopped run has moved is left alone; one
    that can't be moved fails the step.
    """
    if not archive_dir or not files:
        return 0
    common = root or posixpath.commonpath([posixpath.dirname(f) for f in files])

    def move(path: str) -> int:
        target = f"{archive_dir.rstrip('/')}/{posixpath.relpath(path, common)}"
        if not wh.exists(path) and wh.exists(target):
            return 0
        if wh.exists(target) or not wh.rename(path, target):
            raise RuntimeError(f"could not archive {path} as {target}")
        return 1

    # Renames wait for the file system, not for this process.
    with ThreadPoolExecutor(16) as pool:
        return sum(pool.map(move, files))


def run_delivery(
    spark: SparkSession,
    warehouse_root: str,
    delivery: Delivery,
    options: LegOptions = LegOptions(),
    stop_after: str | None = None,
) -> RunResult:
    """Run (or resume) one delivery through every step.

    Finished steps recorded for ``delivery.run_id`` are skipped.
    ``stop_after`` ends the run after the named step, which lets callers
    split a delivery across sessions.
    """
    wh = Warehouse(spark, warehouse_root)
    run, skipped = [], []
    result = RunResult(run, skipped)
    for step in STEPS:
        if wh.step_done(delivery.run_id, step):
            skipped.append(step)
            if step == "extract" and wh.step_done(delivery.run_id, "extract.empty"):
                result.empty_delivery = True
        elif step == "load_airports":
            load_airports(wh, delivery.airport_lines)
            wh.mark_step(delivery.run_id, step)
            run.append(step)
        elif step == "extract":
            has_events, rejected = extract(wh, delivery)
            result.rejected_lines = rejected
            if not has_events:
                result.empty_delivery = True
                wh.mark_step(delivery.run_id, "extract.empty")
            wh.mark_step(delivery.run_id, step)
            run.append(step)
        elif step in ("load_flights", "load_passengers", "load_history"):
            if result.empty_delivery:
                skipped.append(step)
            else:
                if step == "load_flights":
                    load_flights(wh, delivery.run_id)
                elif step == "load_passengers":
                    load_passengers(wh, delivery.run_id)
                else:
                    load_history(wh, delivery.run_id)
                run.append(step)
            wh.mark_step(delivery.run_id, step)
        elif step == "reports":
            result.incremental_reports = write_reports(
                wh, options, None if result.empty_delivery else delivery.run_id
            )
            wh.mark_step(delivery.run_id, step)
            run.append(step)
        elif step == "archive":
            archive_delivery(wh, delivery)
            wh.mark_step(delivery.run_id, step)
            run.append(step)
        if stop_after == step:
            break
    return result


def seed_warehouse(
    spark: SparkSession,
    warehouse_root: str,
    flights: DataFrame,
    passengers: DataFrame,
    history: DataFrame,
    airport_lines: DataFrame | None = None,
) -> Warehouse:
    """Create a warehouse whose stores start as the given tables.

    Used when stores already exist elsewhere (for example exported by an
    earlier system): they become version 1 and history batch ``initial``.
    """
    wh = Warehouse(spark, warehouse_root)
    wh.publish(FLIGHTS, flights)
    wh.publish(PASSENGERS, passengers)
    wh.append_history("initial", history)
    if airport_lines is not None:
        wh.publish(AIRPORTS, airports_from_lines(airport_lines))
    return wh


def report_from_warehouse(spark: SparkSession, warehouse_root: str, options: LegOptions = LegOptions()) -> DataFrame:
    """The weekday-and-season report over a warehouse's current stores.

    It comes from the sums saved with the last reports, if the stores are still
    as they were then, and from the stores otherwise.
    """
    wh = Warehouse(spark, warehouse_root)
    saved = _saved_state(wh, _stores_signature(wh, options))
    if saved is not None:
        return finish(saved, WEEKDAY_SEASON_KEYS)
    _, flights, passengers = current_stores(wh)
    # With its event days, so that a period skips the folders before it.
    return weekday_season_report(wh.read_history(), flights, passengers, options)


def history_from_warehouse(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The warehouse's current status history (four columns)."""
    history, _, _ = current_stores(Warehouse(spark, warehouse_root))
    return history.select("uci", "bookingStatus", "flight_id", "event_ts")


def staged_events_round_trip(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Stage the delivery of a tables folder and read the staged status events back.

    Staging goes to ``warehouse_root`` (default: a new folder under the
    session's checkpoint root), replacing any earlier staging there.
    """
    from aerolake.session import scratch_dir
    from aerolake.sources.tables import Tables

    wh = Warehouse(spark, warehouse_root or scratch_dir(spark, "staging"))
    extract(wh, Delivery(run_id="staging", booking_lines=Tables(spark, tables_dir).booking_lines))
    return spark.read.parquet(staged(wh, "staging", STAGED_EVENTS))
