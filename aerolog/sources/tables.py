"""Fixed-schema readers.

Every reader takes the folder holding the tables as an argument; a table named
``t`` lives at ``<folder>/t.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any store that Spark can read, is a single file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(path) and files.getFileStatus(path).isFile()


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               streaming: bool = False, **options) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    As a stream, a table stored as a single file is watched through its
    folder with a file-name filter, since a file stream source needs a folder.
    """
    schema = schemas.TABLES[name]
    path = table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    if streaming and _is_file(spark, path):
        options.setdefault("pathGlobFilter", path.rpartition("/")[2])
        path = root
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_requests(spark: SparkSession, root: str, fmt: str = "parquet",
                  streaming: bool = False, **options) -> DataFrame:
    """Landed HTTP request log: request_id, received_at, landed_at, user_agent, body."""
    return read_table(spark, root, "requests", fmt, streaming, **options)


def scan_readings(spark: SparkSession, root: str, fmt: str = "parquet", **options) -> DataFrame:
    """The readings store.  ``fmt="csv"`` reads a dump of an existing database."""
    if fmt == "csv":
        options.setdefault("header", "true")
    return read_table(spark, root, "readings", fmt, **options)


def read_samples(spark: SparkSession, root: str, streaming: bool = False, **options) -> DataFrame:
    """Raw device sample logs."""
    return read_table(spark, root, "samples", streaming=streaming, **options)


def read_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Node registry: node, node_lbl, floor."""
    return read_table(spark, root, "nodes")


def read_remap(spark: SparkSession, root: str) -> DataFrame:
    """Replaced devices: old_node, new_node."""
    return read_table(spark, root, "remap")


def read_node_state(spark: SparkSession, root: str) -> DataFrame:
    """Saved throttle state: node, last_accepted_at."""
    return read_table(spark, root, "node_state")
