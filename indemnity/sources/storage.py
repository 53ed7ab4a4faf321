"""Writing, ingesting, snapshotting and exporting tables.

Files are listed through Hadoop's ``FileSystem`` API of the session, so
the same code works on a local disk, HDFS or an object store. Table data
never passes through the driver: only file names, row counts and schema
descriptions (a few rows per table) are collected there.

Publishing is all-or-nothing per label: a snapshot writes every table
under ``root/label/<table>`` and only then the ``_COMPLETE`` marker;
readers ignore labels without it, so a stopped run leaves the previous
complete label in force.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indemnity.session import COMPRESSION

COMPLETE_MARKER = "_COMPLETE"

REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


# ------------------------------------------------------------ file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """``(name, is_directory)`` of each entry directly inside ``folder``, sorted by name."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted((s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling run created itself (never a caller's path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def error_text(exc: Exception) -> str:
    """The first line of the innermost cause of a failed read or write."""
    cause = getattr(exc, "java_exception", None)
    while cause is not None and cause.getCause() is not None:
        cause = cause.getCause()
    text = str(exc if cause is None else cause.toString()).strip()
    return text.splitlines()[0] if text else type(exc).__name__


def required_columns(spark: SparkSession, path: str) -> set[str]:
    """Columns that the Parquet file at ``path`` (of a folder: its first file) declares as never NULL."""
    fs, p = _fs(spark, path)
    files = fs.listFiles(p, True)
    while files.hasNext():
        file = files.next().getPath()
        if file.getName().endswith(".parquet"):
            hadoop = spark.sparkContext._jvm.org.apache.parquet.hadoop
            conf = spark.sparkContext._jsc.hadoopConfiguration()
            reader = hadoop.ParquetFileReader.open(hadoop.util.HadoopInputFile.fromPath(file, conf))
            try:
                fields = reader.getFooter().getFileMetaData().getSchema().getFields()
                return {f.getName() for f in fields if f.getRepetition().toString() == "REQUIRED"}
            finally:
                reader.close()
    return set()


# ------------------------------------------------------------ tables


# Folders written by this process. Only these are removed when another table takes their place.
_written_here: set[str] = set()


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, p = _fs(spark, source)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    The new rows are written beside the old table and renamed into place when
    they are complete, so a failure at any point leaves the old or the new
    table whole, and ``df`` may read the table it replaces. A replaced table
    that this process didn't write itself is kept beside the new one as
    ``_replaced-<name>-<id>``; deleting it is left to its owner.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    parent, name = path.rsplit("/", 1)
    run = uuid.uuid4().hex[:12]
    new, replaced = f"{parent}/_new-{name}-{run}", f"{parent}/_replaced-{name}-{run}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(new, compression=COMPRESSION)
        moved = path_exists(spark, path)
        if moved:
            _rename(spark, path, replaced)
        try:
            _rename(spark, new, path)
        except Exception:
            if moved:
                _rename(spark, replaced, path)
            raise
    except Exception:
        remove_own_folder(spark, new)
        raise
    if moved and path in _written_here:
        remove_own_folder(spark, replaced)
    _written_here.add(path)
    spark.catalog.refreshByPath(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)


def write_and_count(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the table at ``path`` and return the rows written (counted by the writing job)."""
    obs = Observation()
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(obs.get["rows"])


def report(spark: SparkSession, rows: list[tuple], schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """A small report DataFrame (one row per table) from driver-side results."""
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------ ingest


def parquet_files(spark: SparkSession, folder: str, tables=None) -> list[str]:
    """Names of the ``.parquet`` entries directly inside ``folder``, in name order (not recursive).

    With ``tables``, only the entries whose stem is one of them.
    """
    names = [name for name, _ in list_entries(spark, folder) if name.endswith(".parquet")]
    if tables is not None:
        wanted = set(tables)
        names = [n for n in names if n[: -len(".parquet")] in wanted]
    return names


INGEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def ingest_directory(
    spark: SparkSession, source: str, dest: str, on_error: str = "raise", tables=None
) -> DataFrame:
    """Load every ``.parquet`` file of ``source`` as the table named by its stem under ``dest``.

    Files are taken in name order and written unchanged, each replacing
    the destination table of the same name. With ``on_error="raise"`` the
    first failing file stops the job (earlier files stay loaded) and the
    report is ``table_name, rows``; with ``on_error="skip"`` a failing file
    is reported as ``failed`` with its error, leaves its destination as it
    was, and the job goes on. ``tables`` limits the load to those stems.
    """
    if on_error not in ("raise", "skip"):
        raise ValueError("on_error must be 'raise' or 'skip'")
    results = []
    for name in parquet_files(spark, source, tables):
        stem = name[: -len(".parquet")]
        try:
            df = spark.read.parquet(f"{source.rstrip('/')}/{name}")
            rows = write_and_count(df, f"{dest.rstrip('/')}/{stem}")
            results.append((stem, "loaded", rows, None))
        except Exception as exc:
            if on_error == "raise":
                raise
            results.append((stem, "failed", None, error_text(exc)))
    if on_error == "raise":
        return report(spark, [(t, r) for t, _, r, _ in results])
    return report(spark, results, INGEST_SCHEMA)


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def profile_tables(spark: SparkSession, folder: str, tables=None) -> DataFrame:
    """Row count and column layout (position, name, type, nullability) of every Parquet file in ``folder``.

    A file that cannot be read gives one row with its error. The row
    count is a distributed count; only the schema travels to the driver.
    """
    rows = []
    for name in parquet_files(spark, folder, tables):
        stem = name[: -len(".parquet")]
        try:
            df = spark.read.parquet(f"{folder.rstrip('/')}/{name}")
            count, required = df.count(), required_columns(spark, f"{folder.rstrip('/')}/{name}")
            for i, f in enumerate(df.schema.fields, start=1):
                rows.append((stem, count, i, f.name, f.dataType.simpleString(), f.name not in required, None))
        except Exception as exc:
            rows.append((stem, None, None, None, None, None, error_text(exc)))
    return report(spark, rows, PROFILE_SCHEMA)


# ------------------------------------------------------------ snapshots

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def new_label(now: dt.datetime | None = None) -> str:
    """A snapshot label ``yyyyMMddHHmmss`` that sorts in time order."""
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d%H%M%S")


class Release:
    """One label of tables under ``root``: readers see all of them once ``finish`` has written the marker, and none before.

    The marker has a line per table with its name and the folders that hold
    its rows. Usually that is one folder of this label. A table that was
    extended or carried over also names folders of earlier labels, so those
    must stay as long as a later label uses them. What a stopped run wrote is
    on no marker and is never read.
    """

    def __init__(self, spark: SparkSession, root: str, label: str):
        self.spark, self.root, self.label = spark, root.rstrip("/"), label
        labels = complete_labels(spark, root)
        if label in labels:
            raise FileExistsError(f"snapshot {label} already exists and is complete")
        self.before = _table_folders(spark, self.root, labels[-1]) if labels else {}
        self.folders: dict[str, list[str]] = {}
        self.rows: dict[str, int] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a whole table; returns it as written."""
        folder = f"{self.label}/{name}"
        self.rows[name] = write_and_count(df, f"{self.root}/{folder}")
        self.folders[name] = [folder]
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")

    def extend(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to the table of the release before, which is not copied; returns the new rows as written."""
        added = self.write(name, df)
        self.folders[name] = self.before.get(name, []) + self.folders[name]
        return added

    def carry_over(self) -> None:
        """Take all tables of the release before that this one hasn't written as they are."""
        self.folders = self.before | self.folders

    def table(self, name: str) -> DataFrame:
        """A table as readers will see it."""
        return self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in self.folders[name]])

    def finish(self) -> DataFrame:
        """Make the release the current one; returns ``label, table_name, rows`` of what it wrote."""
        lines = [" ".join([name, *folders]) for name, folders in self.folders.items()]
        write_marker(self.spark, f"{self.root}/{self.label}/{COMPLETE_MARKER}", "\n".join(lines))
        return report(self.spark, [(self.label, name, rows) for name, rows in self.rows.items()], SNAPSHOT_SCHEMA)


def _table_folders(spark: SparkSession, root: str, label: str) -> dict[str, list[str]]:
    """The folders, relative to ``root``, of each table that a complete label names."""
    lines = read_marker(spark, f"{root}/{label}/{COMPLETE_MARKER}").split("\n")
    return {name: folders or [f"{label}/{name}"] for name, *folders in (line.split(" ") for line in lines)}


def snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str, label: str) -> DataFrame:
    """Write every table under ``root/label/<table>``, then the label's completion marker, which names the tables."""
    release = Release(spark, root, label)
    for name, df in tables.items():
        release.write(name, df)
    return release.finish()


def complete_labels(spark: SparkSession, root: str) -> list[str]:
    """Labels under ``root`` that carry the completion marker, oldest first."""
    return [
        name
        for name, is_dir in list_entries(spark, root)
        if is_dir and path_exists(spark, f"{root.rstrip('/')}/{name}/{COMPLETE_MARKER}")
    ]


@dataclass
class Restored:
    label: str
    tables: dict[str, DataFrame]


def latest_snapshot(spark: SparkSession, root: str, label: str | None = None) -> Restored:
    """The tables of the newest complete label (or of ``label``, which must be complete)."""
    labels = complete_labels(spark, root)
    if label is None:
        if not labels:
            raise FileNotFoundError(f"no complete snapshot under {root}")
        label = labels[-1]
    elif label not in labels:
        raise FileNotFoundError(f"snapshot {label} under {root} is missing or incomplete")
    root = root.rstrip("/")
    folders = _table_folders(spark, root, label)
    return Restored(label, {name: spark.read.parquet(*[f"{root}/{f}" for f in held]) for name, held in folders.items()})


def restore(spark: SparkSession, root: str, dest: str, label: str | None = None) -> DataFrame:
    """Replace the working tables under ``dest`` with those of the newest complete snapshot.

    Fails, changing nothing, when there is no complete snapshot (or the
    given label is incomplete).
    """
    chosen = latest_snapshot(spark, root, label)
    rows = []
    for name, df in chosen.tables.items():
        rows.append((chosen.label, name, write_and_count(df, f"{dest.rstrip('/')}/{name}")))
    return report(spark, rows, SNAPSHOT_SCHEMA)


# ------------------------------------------------------------ exports

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header: comma-separated, quotes doubled, spaces kept, NULL empty.

    The result is a folder of part files written in parallel, each with
    the header line.
    """
    cols = [
        F.col(f.name).cast(T.StringType()).alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV back with every field as text and an empty field as ''."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def write_jdbc(df: DataFrame, url: str, table: str, column_types: str, properties: dict | None = None) -> None:
    """Replace a database table with ``df``, declaring the column types (``"id VARCHAR(50), ..."``)."""
    (
        df.write.mode("overwrite")
        .option("createTableColumnTypes", column_types)
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read a database table, in parallel ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column and bounds:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
            numPartitions=partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` with named parameters (``:name``) over ``tables`` registered as temporary views.

    Errors are raised, not hidden behind an empty result. Views of the same
    names that the caller had are back afterwards.
    """
    own = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    before = {name: spark.table(name) for name in tables if name in own}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(sql, args=args or {})  # names are resolved here, not when the result is read
    finally:
        for name in tables:
            if name in before:
                before[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
