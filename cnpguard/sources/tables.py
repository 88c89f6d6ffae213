"""Reading source tables and writing result tables.

Source tables are Parquet datasets named after the table (``payments.parquet``
or a ``payments/`` folder, for instance one partitioned by ``snap_date``).
They are always read with their declared schema, so a drifted file fails
loudly instead of silently changing a type.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cnpguard.sources.schemas import SOURCE_SCHEMAS

WAREHOUSE_CONF = "spark.cnpguard.warehouse"


def _file_system(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that Spark resolves it to."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, not a dataset folder."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``: a ``.parquet`` file or dataset folder."""
    candidate = f"{folder.rstrip('/')}/{name}.parquet"
    plain = f"{folder.rstrip('/')}/{name}"
    return plain if path_exists(spark, plain) and not path_exists(spark, candidate) else candidate


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (unknown tables are read as stored)."""
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(spark, folder, name))


class SourceTables:
    """Lazily loaded source tables of one folder; attribute access reads a table once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def payments(self) -> DataFrame:
        return self["payments"]

    @cached_property
    def tenders(self) -> DataFrame:
        return self["tenders"]

    @cached_property
    def accounts(self) -> DataFrame:
        return self["accounts"]

    @cached_property
    def payouts(self) -> DataFrame:
        return self["payouts"]

    @cached_property
    def chargebacks(self) -> DataFrame:
        return self["chargebacks"]

    @cached_property
    def ledger(self) -> DataFrame:
        return self["ledger"]

    @cached_property
    def merchants(self) -> DataFrame:
        return self["merchants"]

    @cached_property
    def bank_accounts(self) -> DataFrame:
        return self["bank_accounts"]

    @cached_property
    def application_cases(self) -> DataFrame:
        return self["application_cases"]

    @cached_property
    def applications(self) -> DataFrame:
        return self["applications"]

    @cached_property
    def application_vars(self) -> DataFrame:
        return self["application_vars"]

    @cached_property
    def shoppers(self) -> DataFrame:
        return self["shoppers"]


def warehouse_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, models and stream checkpoints.

    Taken from ``spark.cnpguard.warehouse``, else a ``cnpguard`` folder under the
    cluster's ``spark.checkpoint.dir``. Both name shared storage on a cluster.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder for result tables"
        )
    return f"{checkpoint.rstrip('/')}/cnpguard"


def output_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"


def dataset_tag(source_dir: str) -> str:
    """Stable folder name for state kept per source dataset (persistent tables, checkpoints)."""
    norm = os.path.normpath(source_dir)
    digest = hashlib.md5(norm.encode()).hexdigest()[:10]
    base = "".join(ch if ch.isalnum() else "_" for ch in os.path.basename(norm)) or "root"
    return f"{base}-{digest}"


def dataset_path(spark: SparkSession, name: str, source_dir: str) -> str:
    """Warehouse folder of state that belongs to one source dataset."""
    return output_path(spark, f"{name}/{dataset_tag(source_dir)}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a result table; CSV output carries a header row."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)
    else:
        writer.format(fmt).save(path)


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV extract with declared types; timestamps keep microseconds and zone."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _write_run_table(df: DataFrame, name: str) -> tuple[str, DataFrame]:
    spark = df.sparkSession
    path = output_path(spark, f"runs/{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return path, spark.read.schema(df.schema).parquet(path)


def write_and_reload(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as a Parquet table and read it back, cutting its lineage.

    Every call writes its own new folder under the warehouse, so a table that another
    job or an earlier result still reads is never replaced. The table lives in shared
    storage, so a lost executor does not lose the result.
    """
    return _write_run_table(df, name)[1]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``write_and_reload`` whose tables are removed when the block ends.

    For steps of a job that nothing reads once the block's own result is written.
    """
    made = []

    def write(df: DataFrame, name: str) -> DataFrame:
        path, table = _write_run_table(df, name)
        made.append(path)
        return table

    try:
        yield write
    finally:
        for path in made:
            fs, folder = _file_system(spark, path)
            fs.delete(folder, True)
