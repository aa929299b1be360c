"""Reading run-record files from their folders."""

import posixpath
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from nimbus.operators.runs import parse_run_files, with_run_dir

FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, size_bytes bigint, content string"
#: Tasks that share the files of one folder; each lists it and reads its own share.
SHARES = 4


class RunFiles(DataSource):
    """All files below the folder ``path``, whole, the empty and hidden ones included, which Spark's own readers leave out."""

    @classmethod
    def name(cls) -> str:
        return "run_files"

    def schema(self) -> str:
        return FILE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RunFilesReader(self.options["path"])


class RunFilesReader(DataSourceReader):
    """Only the folder's own entries are listed beforehand; what lies deeper is listed and read by tasks."""

    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        below = [entry.path for entry in store.get_file_info(fs.FileSelector(root)) if entry.type == fs.FileType.Directory]
        return [InputPartition((folder, share)) for folder in [root, *sorted(below)] for share in range(SHARES)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        store, root = fs.FileSystem.from_uri(self.path)
        folder, share = partition.value
        for entry in store.get_file_info(fs.FileSelector(folder, recursive=folder != root)):
            name = posixpath.relpath(entry.path, root)
            if entry.type == fs.FileType.File and zlib.crc32(name.encode()) % SHARES == share:
                with store.open_input_stream(entry.path) as file:
                    content = file.read()
                modified = datetime.fromtimestamp(entry.mtime_ns / 1e9, timezone.utc).replace(tzinfo=None)
                yield name, modified, len(content), content.decode("utf-8", "replace")


def read_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``, an absolute path or an address, as one row of the table that the run reports take.

    ``file_path`` is the path below ``folder``; ``content`` is the whole text as it stands, so an empty
    file has an empty one; ``corrupt`` says that it is not one JSON value. Files set aside in folders
    named ``corrupted`` are left out.
    """
    spark.dataSource.register(RunFiles)
    listed = spark.read.format("run_files").load(folder)
    return parse_run_files(with_run_dir(listed)).select(*listed.columns, (~F.col("valid")).alias("corrupt"))
