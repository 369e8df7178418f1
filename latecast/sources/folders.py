"""Folder and small-file utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str):
    """Look up a JVM class by its fully qualified name, avoiding a failed classpath search for each parent package."""
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str] | None:
    """Return the column names of the first Parquet file at or under ``path``, or None if there is no file.

    Only that file's footer is read. Unlike Spark's schema inference, this does not trigger a job.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    if fs.getFileStatus(hadoop_path).isFile():
        return _read_footer_columns(spark, hadoop_path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")) and (
            columns := read_parquet_column_names(spark, f"{path}/{name}")
        ):
            return columns
    return None


def _read_footer_columns(spark: SparkSession, hadoop_path) -> list[str]:
    hadoop_conf = spark._jsc.hadoopConfiguration()
    input_file = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(hadoop_path, hadoop_conf)
    # Without explicit options, the reader would reload Hadoop's configuration files.
    options = (
        _get_java_class(spark, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf, hadoop_path)
        .build()
    )
    with closing(
        _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file, options
        )
    ) as reader:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


class TemporaryFolder:
    """A temporary folder with a random name, created under ``parent``.

    As a context manager, it yields its path and is deleted on exit. Otherwise it is deleted when the application ends.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._store, self._location = _get_filesystem_and_path(spark, self.path)
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self._store.cancelDeleteOnExit(self._location)
        self._store.delete(self._location, True)


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, such as fitted parameters, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(document, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by ``write_json``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))
