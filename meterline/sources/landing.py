"""Landing files and partitioned layer tables: reading by schema group.

Monthly files drift: a column may be bigint in one year and double in the
next, or be spelled in another case. One scan over files of different
physical types fails, so files are grouped by their footer schema and each
group is read by one scan. Opening a file is a metadata read on the driver
(one footer per period); a period that cannot be opened is reported as a
failure and the others go on.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.session import use_utc

Period = tuple[int, int]


@dataclass(frozen=True)
class LandingFile:
    """The delivered file of one period; ``path`` is None when none arrived."""

    year: int
    month: int
    path: str | None


@dataclass
class SchemaGroup:
    """Periods whose files share one footer schema, read by one scan.

    ``scan`` reads chosen periods only, so that a retry never opens the files
    of the others."""

    schema: StructType
    periods: list[Period]
    scan: Callable[[Sequence[Period]], DataFrame]

    @cached_property
    def frame(self) -> DataFrame:
        return self.scan(self.periods)


@dataclass
class GroupedRead:
    groups: list[SchemaGroup] = field(default_factory=list)
    failures: dict[Period, str] = field(default_factory=dict)

    @property
    def periods(self) -> list[Period]:
        return sorted(p for g in self.groups for p in g.periods)


def _short(error: Exception) -> str:
    return f"{type(error).__name__}: {str(error).strip()}"


def open_schema(spark: SparkSession, path: str) -> StructType:
    """Footer schema of a file or folder; raises when it cannot be read."""
    return spark.read.parquet(path).schema


def _open_all(spark: SparkSession, items: list[tuple[Period, str]]) -> dict[Period, StructType | Exception]:
    """Footer schemas of many paths, opened concurrently (metadata only)."""
    def one(item):
        period, path = item
        try:
            return period, open_schema(spark, path)
        except Exception as error:  # reported per period by the caller
            return period, error

    with ThreadPoolExecutor(max_workers=OPEN_THREADS) as pool:
        return dict(pool.map(one, items))


OPEN_THREADS = 16
# A file-to-period map of up to this many bytes is sent to every task.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_path(uri: str) -> str:
    """A listed file's URI as ``_metadata.file_path`` shows it: without the
    slashes of an empty authority (``file:///a`` is ``file:/a``)."""
    return re.sub(r"^([A-Za-z][A-Za-z0-9+.-]*):///", r"\1:/", uri)


def _plain_key(uri: str) -> str:
    return "/" + re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/+", "", uri).lstrip("/")


def _group_frame(
    spark: SparkSession, schema: StructType, members: list[tuple[Period, str]], year: str, month: str
) -> DataFrame:
    """One scan over every file of a schema group; each row gets its file's
    period through a join with a small file-to-period map. A row whose file is
    not in the map stops the job rather than being lost."""
    paths = [p for _, p in members]
    frame = spark.read.schema(schema).parquet(*paths)
    # Keys in the encoded form Spark reports file paths in (a space is %20).
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    bases = {_plain_key(str(hadoop_path(p).toUri().toString())).rstrip("/"): period for period, p in members}
    mapping = []
    unmatched = []
    for uri in frame.inputFiles():
        # A member path is the file itself or a folder above it.
        probe = _plain_key(uri)
        while probe and probe not in bases:
            probe = probe.rsplit("/", 1)[0] if "/" in probe.strip("/") else ""
        if probe:
            mapping.append((_row_path(uri), *bases[probe]))
        else:
            unmatched.append(uri)
    if unmatched:
        raise ValueError(f"landing files not matched to a period: {unmatched}")
    files = spark.createDataFrame(mapping, f"source_path string, {year} int, {month} int")
    if sum(len(path) + 8 for path, _, _ in mapping) <= MAX_BROADCAST_BYTES:
        files = F.broadcast(files)
    unknown = F.raise_error(F.concat(F.lit("landing file not matched to a period: "), F.col("source_path"))).cast("int")
    joined = frame.withColumn("source_path", F.col("_metadata.file_path")).join(files, "source_path", "left")
    return joined.withColumn(year, F.coalesce(year, unknown))


def read_landing(
    spark: SparkSession, files: Iterable[LandingFile], year: str = "file_year", month: str = "file_month"
) -> GroupedRead:
    """Read the landing file of each period, each keeping its own schema.

    Files are grouped by footer schema; each group is one scan. Rows carry
    their file's period in ``year``/``month`` columns and the path of the file
    they came from in ``source_path``."""
    use_utc(spark)
    result = GroupedRead()
    present: list[tuple[Period, str]] = []
    seen: dict[Period, str | None] = {}
    for f in files:
        period = (int(f.year), int(f.month))
        if period in seen:
            if seen[period] != f.path:
                result.failures[period] = f"two landing files for one period: {seen[period]} and {f.path}"
                present = [(p, path) for p, path in present if p != period]
            continue
        seen[period] = f.path
        if f.path is None:
            result.failures[period] = "missing: no landing file was delivered"
        else:
            present.append((period, f.path))
    opened = _open_all(spark, present)
    by_schema: dict[str, tuple[StructType, list[tuple[Period, str]]]] = {}
    for period, path in present:
        schema = opened[period]
        if isinstance(schema, Exception):
            result.failures[period] = f"unreadable landing file {path}: {_short(schema)}"
            continue
        by_schema.setdefault(schema.json(), (schema, []))[1].append((period, path))
    for schema, members in by_schema.values():
        def scan(periods: Sequence[Period], schema: StructType = schema, members: list = members) -> DataFrame:
            return _group_frame(spark, schema, [m for m in members if m[0] in periods], year, month)

        result.groups.append(SchemaGroup(schema, [p for p, _ in members], scan))
    return result


def period_path(root: str, period: Period, names: Sequence[str] = ("pickup_year", "pickup_month")) -> str:
    """Folder of one period under a partitioned root (unpadded month)."""
    return f"{root.rstrip('/')}/{names[0]}={period[0]}/{names[1]}={period[1]}"


def existing_periods(
    spark: SparkSession, root: str, names: Sequence[str] = ("pickup_year", "pickup_month")
) -> set[Period]:
    """Period folders present under a partitioned root, from one listing."""
    sc = spark.sparkContext
    jvm = sc._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{names[0]}=*/{names[1]}=*")
    fs = pattern.getFileSystem(sc._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    out = set()
    for status in found:
        if not status.isDirectory():
            continue
        parts = str(status.getPath().toString()).rstrip("/").split("/")
        try:
            y = int(parts[-2].split("=", 1)[1])
            m = int(parts[-1].split("=", 1)[1])
        except (IndexError, ValueError):
            continue
        out.add((y, m))
    return out


def read_partitions(
    spark: SparkSession,
    root: str,
    periods: Iterable[Period],
    names: Sequence[str] = ("pickup_year", "pickup_month"),
    uniform: bool = False,
) -> GroupedRead:
    """Read chosen periods of a partitioned table, one scan per schema group,
    with the period columns recovered from the folder names.

    The period folders come from one listing. With ``uniform=True`` (a table
    this library wrote with one fixed schema, such as silver or gold) all
    present periods are one scan; otherwise each period's footer is opened
    (concurrently) and periods are grouped by schema."""
    use_utc(spark)
    result = GroupedRead()
    wanted = [(int(p[0]), int(p[1])) for p in periods]
    present = existing_periods(spark, root, names)
    items = []
    for period in wanted:
        path = period_path(root, period, names)
        if period not in present:
            result.failures[period] = f"no data folder at {path}"
        else:
            items.append((period, path))
    if not items:
        return result
    if uniform:
        groups = {}
        for i, (period, path) in enumerate(items):
            try:
                groups["all"] = (open_schema(spark, path), items[i:])
                break
            except Exception as error:  # the next period's footer serves as well
                result.failures[period] = f"no readable data at {path}: {_short(error)}"
    else:
        opened = _open_all(spark, items)
        groups = {}
        for period, path in items:
            schema = opened[period]
            if isinstance(schema, Exception):
                result.failures[period] = f"no readable data at {path}: {_short(schema)}"
                continue
            groups.setdefault(schema.json(), (schema, []))[1].append((period, path))
    for schema, members in groups.values():
        def scan(periods: Sequence[Period], schema: StructType = schema, members: list = members) -> DataFrame:
            paths = [path for p, path in members if p in periods]
            frame = spark.read.schema(schema).option("basePath", root).parquet(*paths)
            return frame.withColumns({n: F.col(n).cast("int") for n in names})

        result.groups.append(SchemaGroup(schema, [p for p, _ in members], scan))
    return result


def union_groups(read: GroupedRead, periods: Sequence[Period] | None = None) -> DataFrame | None:
    """All groups, or the chosen periods of them, as one frame; differing
    column types widen (bigint and double become double), missing columns
    become NULL."""
    frame = None
    for group in read.groups:
        chosen = group.periods if periods is None else [p for p in group.periods if p in periods]
        if chosen:
            part = group.scan(chosen)
            frame = part if frame is None else frame.unionByName(part, allowMissingColumns=True)
    return frame


def integral_type(type_name: str) -> bool:
    return type_name in ("tinyint", "smallint", "int", "bigint")


def landing_inventory(spark: SparkSession, read: GroupedRead, files: Iterable[LandingFile]) -> DataFrame:
    """Per readable landing file: rows read (one aggregate over all groups),
    file name, layout ('legacy' when passenger_count is an integer type) and
    the number of columns in the file."""
    names = {(int(f.year), int(f.month)): f.path.rstrip("/").rsplit("/", 1)[-1] for f in files if f.path}
    meta = []
    for group in read.groups:
        fields = {fld.name.lower(): fld.dataType.simpleString() for fld in group.schema.fields}
        layout = "legacy" if integral_type(fields.get("passenger_count", "")) else "current"
        for y, m in group.periods:
            meta.append((y, m, names[(y, m)], layout, len(group.schema.fields)))
    described = spark.createDataFrame(
        meta, "year int, month int, file_name string, layout string, column_count int"
    )
    frame = union_groups(read)
    if frame is None:
        counts = spark.createDataFrame([], "year int, month int, row_count bigint")
    else:
        counts = frame.groupBy(F.col("file_year").alias("year"), F.col("file_month").alias("month")).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count")
        )
    return described.join(counts, ["year", "month"], "left").select(
        "year", "month", "file_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "layout", "column_count",
    )
