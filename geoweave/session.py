"""Session helpers: table loading, the shared work folder and table writes."""

from __future__ import annotations

import os
import re
import threading
import uuid
import zipfile

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession


def get_session(app: str = "geoweave", cores: str = "local[*]") -> SparkSession:
    """A session with the settings this library's jobs expect (UTC, adaptive execution on)."""
    spark = (SparkSession.builder.master(cores).appName(app)
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.ui.enabled", "false")
            .getOrCreate())
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``geoweave`` importable by the Python workers of this application (once per application).

    The package is zipped on the driver and handed out by ``addPyFile``, so executors can run the Arrow-batched
    steps even when the package is only on the driver's path, and no shared folder is needed for it."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = os.path.join(SparkFiles.getRootDirectory(), "package")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "geoweave.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)


def read_layer(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate files: the session's checkpoint folder.

    When the session names none, one is set under the warehouse folder (which a cluster also shares).
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            wh = spark.conf.get("spark.sql.warehouse.dir")
            d = wh.rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work folder for one run's files."""
    return f"{work_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def quote_name(name: str) -> str:
    """A table name as one identifier: plain names pass, anything else is back-quoted."""
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        return name
    return "`" + name.replace("`", "``") + "`"


_NAMING = threading.Lock()


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` (rows and schema) and return the rows written.

    They go to a folder of their own, and the name moves to it when it is complete.  The files of the state before stay
    for jobs that still read them, such as others that build the same table at the same time."""
    spark = df.sparkSession
    folder = f"{table_path(spark, name)}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    with _NAMING:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
        spark.catalog.createTable(quote_name(name), path=folder, source="parquet")
    return spark.read.parquet(folder)


def note_source(spark: SparkSession, name: str, data_dir: str) -> None:
    """Record the folder that a table was built from."""
    folder = data_dir.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {quote_name(name)} SET TBLPROPERTIES ('built.from' = '{folder}')")


def built_from(spark: SparkSession, name: str, data_dir: str) -> bool:
    """Whether table ``name`` exists and was built from ``data_dir``."""
    if not spark.catalog.tableExists(name):
        return False
    return any(r["value"] == data_dir for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").where("key = 'built.from'").collect())


def stored(df: DataFrame, label: str, group_bytes: int = 1 << 27) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and return it read back.

    This cuts the lineage: later steps, and executors that replace lost ones, read the files, whose size Spark
    knows when it plans a join.  ``group_bytes`` bounds a row group, for rows so long that few fit in memory."""
    path = new_output_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").option("parquet.block.size", group_bytes).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(spark: SparkSession, name: str) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + name


def attach_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Make ``name`` the table of the Parquet files in ``folder``; files of a table that had the name stay."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"table {name} exists, and its files would be lost")
        spark.sql(f"DROP TABLE {quote_name(name)}")
    spark.catalog.createTable(name, path=folder, source="parquet")
    spark.catalog.recoverPartitions(name)
    return spark.table(quote_name(name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when it arrives in fewer partitions than that.

    Layer files are small on disk but costly per row (long outlines, grid indexing); a single-file table
    would otherwise run on one core.  Inputs already split wider than the cluster pass through untouched."""
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def in_small_tasks(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Partition ``df`` by ``key`` into tasks of about ``rows`` rows, at least one for each core.

    For steps that are costly per row: sized by bytes alone, a few tasks would hold most of a large layer."""
    n = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
    return df.repartition(n, key)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with an eager reliable checkpoint in the shared checkpoint folder.

    The checkpoint keeps the partitioning and survives the loss of executors.  Persisting first would spare
    one recomputation, but caching wide nested geometry rows measured slower than recomputing them."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
