"""The four stage jobs and the pipeline that runs them in order.

landing files -> bronze -> silver -> quality gate -> gold

Each stage handles all of its periods in one Spark plan per schema group and
writes with dynamic partition overwrite, so only processed periods change.
Row counts per period are read back from what was written, keeping only
rows stamped by this run (one narrow scan), so a count can never include
rows an earlier run left behind.

A bad period does not stop the others: it is recorded in the stage's manifest,
the good periods are written, and the stage raises at the end. If a group's job
fails at run time (a corrupt page behind a readable footer), its periods are
retried by halves, each reading its own files only, until the bad one is alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.trips import FILE_PERIOD, LINEAGE_COLUMNS, PERIOD
from meterline.operators import quality, summaries
from meterline.operators.cleaning import keep_in_period, without_trips
from meterline.operators.projections import MissingColumnError, add_lineage, add_processed_timestamp, require_columns, standardize
from meterline.operators.zones import checked_lookup
from meterline.plans.trip_plan import FREQUENT_ROWS, FilePlan, RunStamp, silver_from_typed, trip_hash
from meterline.session import run_folder, whole_files
from meterline.sources.landing import (
    LandingFile,
    Period,
    SchemaGroup,
    period_path,
    read_landing,
    read_partitions,
    union_groups,
)
from meterline.sources.partitions import (
    TARGET_FILE_BYTES,
    compact_partitions,
    files_per_period,
    input_bytes,
    overwrite_partitions,
    write_empty_periods,
    written_counts,
)
from meterline.sources.reports import overwrite_table, write_json_report

BRONZE_MANIFEST = (
    "period_year int, period_month int, status string, row_count bigint, error string, batch_id string"
)
SILVER_MANIFEST = (
    "period_year int, period_month int, status string, bronze_rows bigint, silver_rows bigint, "
    "rejected_rows bigint, error string, output_path string"
)
GOLD_MANIFEST = "table_name string, year int, month int, status string, rows bigint, error string"

# Bronze bytes whose trips one task sorts, to remove copies, and writes as one silver file.
SORTED_BYTES = 64 * 1024 * 1024

# Part of a large landing file that one task reads, however small the files to write are.
LEAST_READ_BYTES = 128 * 1024 * 1024

GOLD_TABLES = ("daily_trip_summary", "monthly_revenue_summary", "zone_trip_summary")


class StageError(RuntimeError):
    """A stage finished its good periods but at least one period failed."""

    def __init__(self, result: StageResult):
        failed = ", ".join(f"{r[0]}-{r[1]:02d}" for r in result.failed)
        super().__init__(f"{result.stage} failed for {failed}")
        self.result = result


@dataclass
class StageResult:
    """Per-period outcomes of one stage run (one row per period, so the size
    follows the number of periods, never the data)."""

    stage: str
    schema: str
    rows: list[tuple] = field(default_factory=list)
    failed: list[tuple[int, int, str]] = field(default_factory=list)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, self.schema)

    def finish(self, raise_on_failure: bool) -> StageResult:
        if self.failed and raise_on_failure:
            raise StageError(self)
        return self


def _error_text(error: Exception) -> str:
    return f"{type(error).__name__}: {str(error).strip()}"


def _isolated(
    periods: Sequence[Period], attempt: Callable[[Sequence[Period]], dict[Period, object]]
) -> tuple[dict[Period, object], dict[Period, str]]:
    """Run ``attempt`` over all periods at once; if it fails, over each half,
    down to single periods, so one bad period cannot sink the rest."""
    if not periods:
        return {}, {}
    try:
        return attempt(periods), {}
    except Exception as error:
        if len(periods) == 1:
            return {}, {periods[0]: _error_text(error)}
    half = len(periods) // 2
    done, failed = _isolated(periods[:half], attempt)
    more_done, more_failed = _isolated(periods[half:], attempt)
    return done | more_done, failed | more_failed


def _input_counts(typed: DataFrame, periods: Sequence[Period]) -> tuple[dict[Period, int], tuple[int, ...]]:
    """Rows per file period of typed trips, and hashes of the trip keys that very
    many of them share (one scan of the key columns; the hashes are few)."""
    common = F.expr("approx_top_k(trip, 10, 1000)")
    rows = typed.select(*FILE_PERIOD, trip_hash().alias("trip")).groupBy(*FILE_PERIOD).agg(F.count(F.lit(1)), common).collect()
    found = {(int(r[0]), int(r[1])): int(r[2]) for r in rows}
    frequent = {x["item"] for r in rows for x in r[3] or () if x["count"] >= FREQUENT_ROWS}
    return {p: found.get(p, 0) for p in periods}, tuple(sorted(frequent))


def _concurrently(tasks: Sequence[tuple[Sequence[Period], Callable]]) -> list:
    """Run independent isolated attempts as concurrent Spark jobs; each
    returns (done, failed) as ``_isolated`` does."""
    if len(tasks) <= 1:
        return [_isolated(periods, attempt) for periods, attempt in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return list(pool.map(lambda task: _isolated(*task), tasks))


def _only(frame: DataFrame, periods: Sequence[Period], year: str, month: str) -> DataFrame:
    cond = None
    for y, m in periods:
        c = (F.col(year) == y) & (F.col(month) == m)
        cond = c if cond is None else cond | c
    return frame.where(cond)


# ---------------------------------------------------------------- bronze


def bronze_ingestion(
    spark: SparkSession,
    files: Iterable[LandingFile],
    bronze_root: str,
    stamp: RunStamp | None = None,
    max_files: int | None = None,
    raise_on_failure: bool = True,
    file_bytes: int = TARGET_FILE_BYTES,
) -> StageResult:
    """Landing files to bronze, partitioned by pickup period.

    Each period is written as about one file per ``file_bytes`` of its landing
    data, at most ``max_files`` (None: no cap). A landing file that makes one
    bronze file is written by the task that reads it; only larger ones are shuffled.

    Keeps only rows whose pickup lies in the file's month, in the file's own
    column types, and adds ingestion time, source file and the run's batch
    id. A period with no such row fails with '0 rows' and its earlier bronze
    output is left in place."""
    stamp = stamp or RunStamp()
    files = list(files)
    read = read_landing(spark, files)
    sizes = input_bytes(spark, {(int(f.year), int(f.month)): f.path for f in files if f.path})
    result = StageResult("bronze", BRONZE_MANIFEST)
    failures: dict[Period, str] = dict(read.failures)
    counts: dict[Period, int] = {}
    tasks = []
    for group in read.groups:
        pickup = next((n for n in group.schema.names if n.lower() == "tpep_pickup_datetime"), None)
        if pickup is None:
            for p in group.periods:
                failures[p] = "missing required column tpep_pickup_datetime"
            continue

        def attempt(periods: Sequence[Period], group: SchemaGroup = group, ts: str = pickup):
            def bronze(chosen: Sequence[Period]) -> DataFrame:
                rows = add_lineage(group.scan(chosen), stamp.batch_id, stamp.now, F.col("source_path")).drop("source_path")
                kept = keep_in_period(rows, ts, "file_year", "file_month")
                return kept.withColumnsRenamed({"file_year": PERIOD[0], "file_month": PERIOD[1]})

            buckets = files_per_period({p: sizes.get(p, 0) for p in periods}, max_files, file_bytes)
            whole = [p for p in periods if sizes.get(p, 0) <= file_bytes]
            if whole and len(group.scan(whole).inputFiles()) > len(whole):  # a delivery in several files has to be gathered
                whole = []
            spread = [p for p in periods if p not in whole]
            parts = [bronze(whole)] if whole else []
            if spread:
                parts.append(compact_partitions(bronze(spread), buckets))
            overwrite_partitions(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), bronze_root)
            return written_counts(spark, bronze_root, periods, "batch_id", stamp.batch_id)

        tasks.append((group.periods, attempt))
    with whole_files(spark, max(file_bytes, LEAST_READ_BYTES)):
        outcomes = _concurrently(tasks)
    for done, bad in outcomes:
        counts.update(done)
        failures.update(bad)
    for p in dict.fromkeys((int(f.year), int(f.month)) for f in files):
        if p in failures:
            result.rows.append((p[0], p[1], "FAILED", None, failures[p], stamp.batch_id))
            result.failed.append((p[0], p[1], failures[p]))
        elif counts.get(p, 0) == 0:
            result.rows.append((p[0], p[1], "FAILED", None, "0 rows", stamp.batch_id))
            result.failed.append((p[0], p[1], "0 rows"))
        else:
            result.rows.append((p[0], p[1], "SUCCESS", counts[p], None, stamp.batch_id))
    return result.finish(raise_on_failure)


# ---------------------------------------------------------------- silver


def silver_transformation(
    spark: SparkSession,
    periods: Iterable[Period],
    bronze_root: str,
    silver_root: str,
    zones: DataFrame,
    stamp: RunStamp | None = None,
    max_files: int | None = None,
    raise_on_failure: bool = True,
    file_bytes: int = SORTED_BYTES,
) -> StageResult:
    """Bronze periods to silver: typed, cleaned, deduplicated, zone-enriched.

    Files per period follow the period's bronze size (about one for each
    ``file_bytes``, which one task sorts in memory), at most ``max_files`` (None: no cap).

    Each processed period is replaced whole; a period whose rows are all
    rejected is written empty. Bronze groups of different layouts are typed
    separately and combined after typing."""
    stamp = stamp or RunStamp()
    periods = list(dict.fromkeys((int(y), int(m)) for y, m in periods))
    zones, broadcastable = checked_lookup(zones)
    read = read_partitions(spark, bronze_root, periods)
    failures: dict[Period, str] = {p: "no bronze data: " + e for p, e in read.failures.items()}
    typed_groups: list[tuple[list[Period], DataFrame]] = []
    for group in read.groups:
        try:
            require_columns(group.frame)
        except MissingColumnError as error:
            for p in group.periods:
                failures[p] = str(error)
            continue
        typed = standardize(group.frame, keep=(*PERIOD, *LINEAGE_COLUMNS))
        typed = typed.withColumnsRenamed({PERIOD[0]: "file_year", PERIOD[1]: "file_month"})
        typed_groups.append((group.periods, typed))
    good = sorted(p for ps, _ in typed_groups for p in ps)

    def attempt(chosen: Sequence[Period]):
        frames = [_only(t, [p for p in ps if p in chosen], "file_year", "file_month")
                  for ps, t in typed_groups if any(p in chosen for p in ps)]
        typed = frames[0]
        for frame in frames[1:]:
            typed = typed.unionByName(frame)
        sizes = input_bytes(spark, {p: period_path(bronze_root, p) for p in chosen})
        b, frequent = _input_counts(typed, chosen)
        plan = FilePlan(files_per_period(sizes, max_files, file_bytes), frequent)
        overwrite_partitions(silver_from_typed(typed, zones, stamp, broadcastable=broadcastable, arrange=plan), silver_root)
        s = written_counts(spark, silver_root, chosen, "silver_processed_timestamp", stamp.now)
        return {p: (b[p], s[p]) for p in chosen}

    done, bad = _isolated(good, attempt) if good else ({}, {})
    failures.update(bad)
    emptied = [p for p, (_, s) in done.items() if s == 0]
    if emptied:
        template = silver_from_typed(typed_groups[0][1], zones, stamp, broadcastable=broadcastable)
        write_empty_periods(spark, template, silver_root, emptied)
    result = StageResult("silver", SILVER_MANIFEST)
    for p in periods:
        path = period_path(silver_root, p)
        if p in failures:
            result.rows.append((p[0], p[1], "FAILED", None, None, None, failures[p], path))
            result.failed.append((p[0], p[1], failures[p]))
        else:
            b, s = done[p]
            result.rows.append((p[0], p[1], "SUCCESS", b, s, b - s, None, path))
    return result.finish(raise_on_failure)


# ---------------------------------------------------------------- quality


@dataclass
class QualityRun:
    summary: DataFrame
    report: DataFrame
    report_path: str
    summary_path: str
    status: str


def data_quality_checks(
    spark: SparkSession,
    periods: Iterable[Period],
    silver_root: str,
    quality_root: str,
    stamp: RunStamp | None = None,
    as_of: dt.date | None = None,
    raise_on_failure: bool = True,
) -> QualityRun:
    """Validate silver periods against the sixteen rules in one pass.

    Saves the run report (JSON named by UTC time, history kept) and replaces
    the per-period summary table, then raises QualityGateError when the run
    failed: a period failed a check or could not be read. An unreadable period
    is a runtime failure of the report; the others are still validated."""
    stamp = stamp or RunStamp()
    periods = list(dict.fromkeys((int(y), int(m)) for y, m in periods))
    read = read_partitions(spark, silver_root, periods, uniform=True)
    rules = quality.trip_rules(as_of)
    counted = [f"r{i}" for i, rule in enumerate(rules) if rule.violation is not None]
    schema = ", ".join(["year int, month int, row_count bigint", *[f"{c} bigint" for c in counted]])

    def attempt(chosen: Sequence[Period]) -> dict[Period, object]:
        """Rule counts of the chosen periods: one scan, one row per period."""
        silver = union_groups(read, chosen).withColumns({"year": F.col(PERIOD[0]), "month": F.col(PERIOD[1])})
        wide = quality.count_violations(silver, rules, spark.createDataFrame(chosen, "year int, month int"))
        return {(r["year"], r["month"]): r for r in wide.select("year", "month", "row_count", *counted).collect()}

    counts, unreadable = _isolated(read.periods, attempt)
    wide = spark.createDataFrame([tuple(counts[p]) for p in sorted(counts)], schema)
    results = quality.rule_results(wide, rules)
    summary = quality.quality_summary(results, wide.select("year", "month", "row_count"))
    failures = [(p[0], p[1], e) for p, e in sorted((read.failures | unreadable).items())]
    report = quality.validation_report(summary, results, failures, len(periods), stamp.now, silver_root)
    report_path = write_json_report(report, f"{quality_root.rstrip('/')}/validation_reports", "silver_validation_report", stamp.now)
    summary_path = f"{quality_root.rstrip('/')}/silver_summary_table"
    overwrite_table(summary, summary_path)
    stored = spark.read.schema(report.schema).json(report_path)
    status = stored.select("overall_status").first()["overall_status"]
    run = QualityRun(spark.read.parquet(summary_path), stored, report_path, summary_path, status)
    if raise_on_failure and status != "PASS":
        raise quality.QualityGateError(f"data quality validation status is {status}")
    return run


# ---------------------------------------------------------------- gold


def _gold_frames(parts: DataFrame, periods: Sequence[Period], stamp: RunStamp) -> dict[str, DataFrame]:
    """The three tables, rolled up from the shared groups of ``trip_parts``."""
    readable = parts.sparkSession.createDataFrame(list(periods), f"{PERIOD[0]} int, {PERIOD[1]} int")
    frames = {
        "daily_trip_summary": summaries.daily_trip_summary(parts, combine=True),
        "monthly_revenue_summary": summaries.monthly_revenue_summary(parts, readable, combine=True),
        "zone_trip_summary": summaries.zone_trip_summary(parts, "pickup", combine=True),
    }
    return {name: add_processed_timestamp(f, "gold", stamp.now) for name, f in frames.items()}


def gold_processing_log(result: StageResult, gold_root: str, now: dt.datetime, spark: SparkSession) -> DataFrame:
    """Per gold table: target, months succeeded and failed, failure details."""
    outcomes = result.frame(spark)
    failed_item = F.struct(F.col("year"), F.col("month"), F.col("error"))
    return outcomes.groupBy("table_name").agg(
        F.count_if(F.col("status") == "SUCCESS").cast("bigint").alias("successful_months"),
        F.count_if(F.col("status") == "FAILED").cast("bigint").alias("failed_months"),
        F.sort_array(F.collect_list(F.when(F.col("status") == "FAILED", failed_item))).alias("failed"),
    ).select(
        "table_name",
        F.concat(F.lit(gold_root.rstrip("/") + "/"), F.col("table_name")).alias("target"),
        "successful_months",
        "failed_months",
        "failed",
        F.lit(now).cast("timestamp").alias("created_at_utc"),
    )


def gold_analytics(
    spark: SparkSession,
    periods: Iterable[Period],
    silver_root: str,
    gold_root: str,
    log_root: str,
    stamp: RunStamp | None = None,
    raise_on_failure: bool = True,
    tables: Sequence[str] = GOLD_TABLES,
    cancelled: DataFrame | None = None,
) -> StageResult:
    """Silver periods to the daily, monthly and zone summary tables (or those in
    ``tables``), one file per period each; saves the processing log and raises
    at the end if any period of any table failed. Trips whose key is among
    ``cancelled`` are left out.

    Trips are read once: their sums per day and zone, a table whose size does not
    grow with the trips, are stored in the shared work folder and feed all three."""
    stamp = stamp or RunStamp()
    periods = list(dict.fromkeys((int(y), int(m)) for y, m in periods))  # a period listed twice is published once
    read = read_partitions(spark, silver_root, periods, uniform=True)
    result = StageResult("gold", GOLD_MANIFEST)

    def combine(chosen: Sequence[Period]) -> dict[Period, str]:
        path = run_folder(spark, "gold-parts")
        silver = union_groups(read, chosen)
        if cancelled is not None:
            silver = without_trips(silver, cancelled)
        summaries.trip_parts(silver).write.mode("overwrite").parquet(path)
        return dict.fromkeys(chosen, path)

    stored, unreadable = _isolated(read.periods, combine)
    tasks = []
    if stored:
        parts = spark.read.parquet(*sorted(set(stored.values())))
        frames = _gold_frames(parts, sorted(stored), stamp)
        for table in tables:
            def attempt(chosen: Sequence[Period], frame: DataFrame = frames[table],
                        target: str = f"{gold_root.rstrip('/')}/{table}"):
                out = _only(frame, chosen, *PERIOD)
                overwrite_partitions(compact_partitions(out, 1), target)
                counts = written_counts(spark, target, chosen, "gold_processed_timestamp", stamp.now)
                emptied = [p for p, n in counts.items() if n == 0]
                if emptied:
                    write_empty_periods(spark, frame, target, emptied)
                return counts

            tasks.append((sorted(stored), attempt))
    # The three tables are independent; their jobs run concurrently.
    outcomes = dict(zip(tables, _concurrently(tasks)))
    for table in tables:
        counts, table_failures = outcomes.get(table, ({}, {}))
        for p in periods:
            error = read.failures.get(p) or unreadable.get(p) or table_failures.get(p)
            if error is not None:
                error = error if p in table_failures else f"no silver data: {error}"
                result.rows.append((table, p[0], p[1], "FAILED", None, error))
                result.failed.append((p[0], p[1], f"{table}: {error}"))
            else:
                result.rows.append((table, p[0], p[1], "SUCCESS", counts.get(p, 0), None))
    log = gold_processing_log(result, gold_root, stamp.now, spark)
    write_json_report(log, log_root, "gold_processing_log", stamp.now)
    return result.finish(raise_on_failure)


# ---------------------------------------------------------------- pipeline


@dataclass(frozen=True)
class PipelineConfig:
    """Where each layer lives and which periods a run covers."""

    landing: tuple[LandingFile, ...]
    bronze_root: str
    silver_root: str
    quality_root: str
    gold_root: str
    as_of: dt.date | None = None
    max_files: int | None = None
    file_bytes: int = TARGET_FILE_BYTES

    @property
    def periods(self) -> list[Period]:
        return list(dict.fromkeys((f.year, f.month) for f in self.landing))


def run_pipeline(spark: SparkSession, config: PipelineConfig, zones: DataFrame, stamp: RunStamp | None = None) -> dict:
    """Bronze, silver, quality and gold in order; the first stage that raises
    stops the run, so a failed quality gate leaves gold unwritten."""
    stamp = stamp or RunStamp()
    out = {}
    out["bronze"] = bronze_ingestion(spark, config.landing, config.bronze_root, stamp, config.max_files, file_bytes=config.file_bytes)
    out["silver"] = silver_transformation(
        spark, config.periods, config.bronze_root, config.silver_root, zones, stamp, config.max_files,
        file_bytes=min(config.file_bytes, SORTED_BYTES),
    )
    out["quality"] = data_quality_checks(
        spark, config.periods, config.silver_root, config.quality_root, stamp, config.as_of
    )
    out["gold"] = gold_analytics(
        spark, config.periods, config.silver_root, config.gold_root,
        f"{config.gold_root.rstrip('/')}/_logs", stamp,
    )
    return out


def read_gold(spark: SparkSession, gold_root: str, table: str) -> DataFrame:
    """A gold table as published, period columns recovered from the path."""
    return spark.read.parquet(f"{gold_root.rstrip('/')}/{table}")
