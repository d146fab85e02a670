"""Parquet tables under one shared root folder, with a run log.

Plain Parquet has no MERGE or transactions, so no file is ever replaced. A run
writes new files, which count once the run is logged. Three kinds of table
exist:

* **append** – a load adds rows under a partition ``_commit=<id>`` of its own.
* **partition merge** – a run writes the day, month or bucket partitions that it
  changes anew, as a commit that takes their place.
* **versioned** – a run writes the whole table into a new folder.

The run log (``_runs/table=<name>``) holds one small row for each run: its time,
what it wrote and the columns where they changed. Older files keep the columns
they were written with and are mapped to the newest ones when read. Each table
has a log of its own, so loads of different tables can commit concurrently.
Pending runs are those after the last logged one, which is what makes every load
resumable after a stop.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import re
import uuid
from collections import defaultdict, namedtuple
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starloom.operators.incremental import schema_sync

RUN_LOG = (
    "run_ts timestamp, committed_at timestamp, location string, data_layer string, description string, partitioned_by string, "
    "clustered_by string, table_schema string, high_water string, commit_id string, partitions string"
)
Entry = namedtuple("Entry", re.findall(r"(\w+) (?:timestamp|string)", RUN_LOG))

COMMIT = "_commit"
#: Parts a commit's id from the column that tells its runs apart, see :meth:`TableStore.append`.
BY_RUN = "-by-"


def _as_collected(run: dt.datetime) -> dt.datetime:
    """An instant in the form in which Spark returns timestamps to Python."""
    return run.astimezone().replace(tzinfo=None) if run.tzinfo else run


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    It is read from the session; a folder is chosen only when the session has
    none, which happens in local tests.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for the warehouse"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder if unset."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder}/rdd-checkpoints")
    return folder


#: Raised by hand when tables written under the old rules must not be added to.
RULES_VERSION = 5


def _slug(text: str) -> str:
    digest = hashlib.sha1(text.encode()).hexdigest()[:10]
    tail = re.sub(r"[^A-Za-z0-9]+", "_", text.rstrip("/").split("/")[-1])[-40:]
    return f"{tail}-{digest}"


class TableStore:
    """Tables of one warehouse, stored as Parquet below ``root``."""

    #: Tables read last, with the log entry that was their newest then.
    _tables: dict[tuple[str, str], tuple[tuple, DataFrame]] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: dict[str, list[Entry]] = {}

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, name: str = "warehouse") -> "TableStore":
        """The warehouse built from ``source_dir``, kept under the shared folder.

        The folder is tied to ``RULES_VERSION``: other changes of the code go
        on with the tables that are there.
        """
        base = ensure_checkpoint_dir(spark)
        return cls(spark, f"{base}/starloom-rules-{RULES_VERSION}/{name}/{_slug(source_dir)}")

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> "TableStore":
        """A warehouse in a fresh folder of its own under the shared folder."""
        base = ensure_checkpoint_dir(spark)
        return cls(spark, f"{base}/starloom-scratch/{name}-{uuid.uuid4().hex[:12]}")

    # -- locations -----------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log_path(self) -> str:
        return f"{self.root}/_runs"

    # -- reading -------------------------------------------------------
    def try_read(self, path: str, schema: StructType | None = None) -> DataFrame | None:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            df = reader.parquet(path)
            df.schema  # resolve now so a missing folder fails here
            return df
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def run_log(self) -> DataFrame:
        df = self.try_read(self._log_path(), StructType.fromDDL(f"{RUN_LOG}, table string"))
        return self.spark.createDataFrame([], f"{RUN_LOG}, table string") if df is None else df

    def entries(self, table: str) -> list[Entry]:
        """What is logged for ``table``, by run and then by when it was logged."""
        if table not in self._log:
            held = self.try_read(f"{self._log_path()}/table={table}", StructType.fromDDL(RUN_LOG))
            self._log[table] = [] if held is None else sorted((Entry(*row) for row in held.collect()), key=lambda e: e[:2])
        return self._log[table]

    def last_run(self, table: str) -> tuple[dt.datetime | None, str | None]:
        """Time and folder of the last run applied to ``table``."""
        entries = self.entries(table)
        return (entries[-1].run_ts, entries[-1].location) if entries else (None, None)

    def partitions(self, table: str) -> dict[str, str]:
        """The current commit of each partition, for tables merged by partition."""
        current: dict[str, str | None] = {}
        for entry in self.entries(table):
            current |= json.loads(entry.partitions or "{}")
        return {value: commit for value, commit in current.items() if commit}

    def runs_after(self, table: str, run_ts: dt.datetime | None) -> list[dt.datetime]:
        """Applied runs of ``table`` later than ``run_ts``, ascending."""
        return sorted({e.run_ts for e in self.entries(table) if run_ts is None or e.run_ts > run_ts})

    def commits(self, table: str) -> dict[str, list[dt.datetime]]:
        """Append commits that make up ``table``, each with the runs whose rows count.

        Two jobs may have loaded a run at the same time. The later one's rows
        stay invisible. No runs are named where all of a commit's rows count.
        """
        first, logged, counted = {}, defaultdict(set), defaultdict(list)
        for entry in self.entries(table):
            if entry.commit_id:
                logged[entry.commit_id].add(entry.run_ts)
                first.setdefault(entry.run_ts, entry.commit_id)
        for run, commit in first.items():
            counted[commit].append(run)
        return {c: runs if BY_RUN in c and len(runs) < len(logged[c]) else [] for c, runs in sorted(counted.items())}

    def high_water(self, table: str) -> dt.date | None:
        """Greatest date held by ``table`` as of its last run, from the log."""
        marks = [e.high_water for e in self.entries(table) if e.high_water]
        return dt.date.fromisoformat(marks[-1]) if marks else None

    def columns(self, table: str) -> list[StructType]:
        """All shapes that ``table`` has had, the newest last."""
        return [StructType.fromJson(json.loads(e.table_schema)) for e in self.entries(table) if e.table_schema]

    def is_applied(self, table: str, run_ts: dt.datetime) -> bool:
        return any(e.run_ts == run_ts for e in self.entries(table))

    def read(self, table: str) -> DataFrame | None:
        """Current content of ``table``; None if nothing was committed yet.

        The DataFrame (and so its file listing) is reused until another run
        is logged for the table.
        """
        entries = self.entries(table)
        if not entries:
            return None
        newest, held = (len(entries), entries[-1]), self._tables.get((self.root, table))
        if held is None or held[0] != newest or held[1].sparkSession is not self.spark:
            held = self._tables[self.root, table] = newest, self._read(table, entries)
        return held[1]

    def _read(self, table: str, entries: list[Entry]) -> DataFrame:
        shapes, location = self.columns(table), entries[-1].location
        partitions = self.partitions(table)
        commits = {} if partitions else self.commits(table)
        current = [f"{commit}/{value}" for value, commit in partitions.items()] or list(commits)
        if not current:
            return self.try_read(location, shapes[-1])
        shape, written = -1, {}
        for entry in entries:
            shape += bool(entry.table_schema)
            for commit in (entry.commit_id, *json.loads(entry.partitions or "{}").values()):
                written.setdefault(commit, shape)
        by_shape = defaultdict(list)
        for name in current:
            by_shape[written[name.partition("/")[0]]].append(name)
        parts = []
        for shape, names in sorted(by_shape.items()):
            part = self.try_read(location, StructType(shapes[shape].fields).add(COMMIT, StringType()))
            # Spark works this out for each partition, so files of others aren't opened.
            place = F.concat(COMMIT, F.lit("/"), F.col(shapes[shape].names[-1]).cast("string")) if partitions else F.col(COMMIT)
            part = part.filter(place.isin(names))
            for name in names:
                if commits.get(name):
                    part = part.filter((F.col(COMMIT) != name) | F.col(name.partition(BY_RUN)[2]).isin(commits[name]))
            part = part.drop(COMMIT)
            for newer in shapes[shape + 1 :]:
                part = schema_sync(part, newer)
            parts.append(part)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    # -- writing -------------------------------------------------------
    def log_runs(self, table: str, runs: list[dt.datetime], location: str, layer: str | None = None,
                 description: str | None = None, partitioned_by: list[str] | None = None,
                 clustered_by: list[str] | None = None, schema: StructType | None = None,
                 high_water: dt.date | None = None, commit: str | None = None,
                 partitions: dict[str, str | None] | None = None) -> None:
        """Record applied runs with the table's labels; this append is the
        commit point of a load."""
        now, shapes = dt.datetime.now(), self.columns(table)
        known = schema is None or (shapes and shapes[-1].simpleString() == schema.simpleString())
        labels = layer, description, ",".join(partitioned_by or []) or None, ",".join(clustered_by or []) or None
        new = [
            Entry(
                _as_collected(run), now, location, *labels,
                None if known or i else schema.json(),
                high_water.isoformat() if high_water else None,
                commit,
                json.dumps(partitions) if partitions and i == len(runs) - 1 else None,
            )
            for i, run in enumerate(runs)
        ]
        held = self.entries(table)
        self.spark.createDataFrame(new, RUN_LOG).coalesce(1).write.mode("append").parquet(f"{self._log_path()}/table={table}")
        self._log[table] = sorted([*held, *new], key=lambda e: e[:2])

    def catalog(self) -> DataFrame:
        """Latest labels per table: data layer, description, location, layout."""
        labels = ["data_layer", "description", "location", "partitioned_by", "clustered_by"]
        latest = F.max_by(F.struct(*labels), F.struct("run_ts", "committed_at")).alias("latest")
        return self.run_log().groupBy("table").agg(latest).select("table", "latest.*")

    def write_version(self, df: DataFrame, table: str, run_ts: dt.datetime) -> str:
        """Write the full new content of ``table`` for the run at ``run_ts``; returns its folder."""
        location = f"{self.path(table)}/v={run_ts:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        write_table(df, location, "overwrite")
        return location

    def append(self, df: DataFrame, table: str,
               partition_by: list[str] | None = None,
               cluster_by: list[str] | None = None,
               commit: str | None = None, run_column: str | None = None,
               columns: Sequence[Column] | None = None, ranges_of: DataFrame | None = None) -> tuple[str, str]:
        """Write ``df`` as a new commit of ``table``; returns (location, commit).

        The rows stay invisible to :meth:`read` until the commit is logged.
        Writing the same commit id again replaces it. ``run_column`` is the
        table's column that holds the run of a row, so that of two jobs that
        load the same runs at once each run is taken from one. For ``columns``
        and ``ranges_of`` see :func:`write_table`.
        """
        location = f"{self.path(table)}/data"
        commit = commit or uuid.uuid4().hex + (BY_RUN + run_column if run_column else "")
        write_table(df, f"{location}/{COMMIT}={commit}", "overwrite", partition_by, cluster_by, columns=columns, ranges_of=ranges_of)
        return location, commit

    def replace_partitions(self, df: DataFrame, table: str, field: str,
                           cluster_by: list[str] | None = None,
                           replaced: Sequence[str] = (), ranges_of: DataFrame | None = None) -> tuple[str, dict[str, str | None]]:
        """Write whole new partitions of ``table``; returns (location, changed partitions) for the log.

        ``field``, the last column of ``df``, names the partitions and is never
        NULL. Partitions in ``replaced`` end even if ``df`` has no rows for
        them. Until the new ones are logged, readers see the old ones.
        """
        location, commit = f"{self.path(table)}/data", uuid.uuid4().hex
        folder = f"{location}/{COMMIT}={commit}"
        write_table(df, folder, "overwrite", [field], cluster_by, ranges_of=ranges_of)
        files = self.spark.read.schema(df.schema).parquet(folder).inputFiles()
        written = {unquote(value) for file in files for value in re.findall(f"/{field}=([^/]*)/", file)}
        return location, dict.fromkeys(replaced) | dict.fromkeys(sorted(written), commit)


#: A cluster column's values are cut into two to this power of ranges.
_RANGE_BITS = 4


def _as_number(df: DataFrame, name: str) -> Column:
    """A number in the order of the column's values; of texts, their first seven bytes count."""
    kind = dict(df.dtypes)[name]
    if kind == "string":
        return F.conv(F.rpad(F.left(F.hex(F.substring(name, 1, 7)), F.lit(14)), 14, "0"), 16, 10).cast("double")
    if kind == "date":
        return F.unix_date(name).cast("double")
    return F.unix_micros(name).cast("double") if kind.startswith("timestamp") else F.col(name).cast("double")


def value_ranges(df: DataFrame, columns: Sequence[str]) -> Row:
    """Bounds that cut each column's values into ranges of about equally many rows, from one pass over ``df``."""
    shares = [k / 2**_RANGE_BITS for k in range(1, 2**_RANGE_BITS)]
    return df.agg(*[F.percentile_approx(_as_number(df, c), shares, 1000) for c in columns]).first()


def in_z_order(df: DataFrame, columns: Sequence[str], bounds: Row, place: str) -> DataFrame:
    """``df`` with a sort key ``place`` in which all columns count alike (Z-order).

    It takes the bits of the columns' value ranges in turn, so that rows near
    each other in the order are near in every column. Each bound that a value
    exceeds adds what its range has over the one before, so a row is compared
    once with each bound.
    """
    def bits(reached: int, i: int) -> int:
        return sum((reached >> bit & 1) << (bit * len(columns) + i) for bit in range(_RANGE_BITS))

    numbers = {f"{place}_{i}": _as_number(df, c) for i, c in enumerate(columns)}
    steps = [
        F.when(F.col(number) > bound, F.lit(bits(k + 1, i) - bits(k, i)).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
        for i, (number, own) in enumerate(zip(numbers, bounds))
        for k, bound in enumerate(sorted(set(own or [0.0])))
    ]
    ranged = df.select("*", *[number.alias(name) for name, number in numbers.items()])
    return ranged.select(*df.columns, sum(steps).alias(place))


def write_table(df: DataFrame, location: str, mode: str,
                partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None,
                dynamic_overwrite: bool = False,
                columns: Sequence[Column] | None = None,
                ranges_of: DataFrame | None = None) -> None:
    """Write Parquet, partitioned and clustered as asked.

    Rows of a partition are brought together, and adaptive execution splits
    large partitions into several tasks. A single cluster column is range
    partitioned instead, so that a hot day is split by its values. Rows are
    sorted by the cluster column, or by several in Z-order, so that row groups
    carry tight min/max statistics for data skipping on each of them.

    With ``columns``, these are written instead of the columns of ``df``. They
    are worked out once the rows are in place, so that long values such as hash
    keys are neither shuffled nor sorted. The Z-order follows the values of
    ``ranges_of``, if given: rows spread about like those of ``df``, which may
    be costly to work out twice.
    """
    partition_by = partition_by or []
    cluster_by = [c for c in cluster_by or [] if c not in partition_by]
    out = df
    if len(cluster_by) > 1:
        bounds = value_ranges(df if ranges_of is None else ranges_of, cluster_by)
        if partition_by:
            out = in_z_order(df.hint("rebalance", *[F.col(c) for c in partition_by]), cluster_by, bounds, "_place")
        else:
            out = in_z_order(df, cluster_by, bounds, "_place").repartitionByRange("_place")
        out = out.sortWithinPartitions(*partition_by, "_place", *cluster_by).drop("_place")
    elif cluster_by:
        out = out.repartitionByRange(*partition_by, *cluster_by).sortWithinPartitions(*partition_by, *cluster_by)
    elif partition_by:
        out = out.hint("rebalance", *[F.col(c) for c in partition_by])
    if columns:
        out = out.select(*columns)
    # Hash keys take half the space that Parquet's default needs.
    writer = out.write.mode(mode).option("compression", "zstd")
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


# Partition granularities: the derived partition column's expression.
GRANULARITY = {
    "day": lambda c: F.to_date(c),
    "month": lambda c: F.trunc(F.to_date(c), "month"),
    "year": lambda c: F.year(c),
}


def partitioned_write(df: DataFrame, location: str, field: str, granularity: str = "day",
                      mode: str = "overwrite", cluster_by: list[str] | None = None,
                      dynamic_overwrite: bool = True) -> str:
    """Write ``df`` partitioned on the day, month or year of ``field``.

    A date column partitioned by day is used as is; otherwise a derived column
    ``<field>_<granularity>`` holds the partition value.  With dynamic
    overwrite only the partitions present in ``df`` are replaced.
    """
    is_date = dict(df.dtypes).get(field) == "date"
    if granularity == "day" and is_date:
        part = field
        out = df
    else:
        part = f"{field}_{granularity}"
        out = df.withColumn(part, GRANULARITY[granularity](F.col(field)))
    write_table(out, location, mode, [part], cluster_by, dynamic_overwrite=dynamic_overwrite and mode == "overwrite")
    return part


def overwrite_partitions(spark: SparkSession, df: DataFrame, location: str,
                         partition_by: list[str], cluster_by: list[str] | None = None) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite)."""
    write_table(df, location, "overwrite", partition_by, cluster_by, dynamic_overwrite=True)


def remove_staged(spark: SparkSession, location: str) -> None:
    """Delete a staging folder this job wrote and has finished reading.

    Only called on folders a job created itself in the same run, after the
    write that consumed them has committed.  Uses the cluster's file system
    through Hadoop's API; where that is unavailable the folder is left.
    """
    try:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(location)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    except Exception as error:
        logging.getLogger(__name__).warning("%s is left behind: %s", location, error)


def materialize(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to ``location`` and read it back, cutting its lineage.

    Used between the rounds of iterative jobs: a lost executor then
    recomputes one round from files in the shared folder, not the whole chain.
    """
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
