"""List, read and write text files by exact name on the executors.

Spark's file sources skip names that begin with '_' or '.', and its sinks generate their own file
names. When file names carry data, tasks use Arrow's file systems instead: local or mounted, HDFS,
S3, GCS and Azure.
"""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.sources.files import SharedPath
from riskflow.sources.scratch import store

SPLIT_BYTES = 16 * 2**20
_SPLITS_PER_TASK = 64
_LOOK_AHEAD_BYTES = 2**16


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files in the subfolders of ``root``, with relative ``path`` and ``size``."""
    root_uri = _normalise_uri(spark, root)

    def list_folders(batches):
        list(batches)
        filesystem, root_path = fs.FileSystem.from_uri(root_uri)
        entries = filesystem.get_file_info(
            fs.FileSelector(root_path, allow_not_found=True)
        )
        yield _to_string_batch(
            folder=[entry.path for entry in entries if not entry.is_file]
        )

    def list_folder_files(batches):
        filesystem, root_path = fs.FileSystem.from_uri(root_uri)
        for row in _rows(batches):
            entries = filesystem.get_file_info(
                fs.FileSelector(row["folder"], recursive=True)
            )
            sizes = {
                entry.path[len(root_path) + 1 :]: entry.size
                for entry in entries
                if entry.is_file
            }
            yield _to_string_batch(path=list(sizes)).append_column(
                "size", pa.array(sizes.values(), "int64")
            )

    folders = spark.range(0, 1, 1, 1).mapInArrow(list_folders, "folder string")
    folders = folders.repartition(spark.sparkContext.defaultParallelism)
    return folders.mapInArrow(list_folder_files, "path string, size long")


def read_lines(files: DataFrame, root: str) -> DataFrame:
    """Return each line's ``path`` and ``line_text``, with ``split`` and ``row`` as per-file sort keys.

    Large files are read in splits. Lines are delimited by line feeds, which are stripped.
    """
    spark = files.sparkSession
    root_uri = _normalise_uri(spark, root)
    split_bytes = SPLIT_BYTES
    split_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    )
    splits, num_splits = store(
        files.filter("size > 0").select("path", split_offsets.alias("split"))
    )

    def read_splits(batches):
        filesystem, root_path = fs.FileSystem.from_uri(root_uri)
        for row in _rows(batches):
            with filesystem.open_input_file(f"{root_path}/{row['path']}") as file:
                start, stop = (
                    _find_line_start(file, row["split"] + offset)
                    for offset in (0, split_bytes)
                )
                content = file.read_at(stop - start, start)
            if content:
                lines = content.decode(errors="replace").removesuffix("\n").split("\n")
                batch = _to_string_batch(
                    path=[row["path"]] * len(lines), line_text=lines
                )
                batch = batch.append_column(
                    "split", pa.repeat(row["split"], len(lines))
                )
                yield batch.append_column("row", pa.array(range(len(lines))))

    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_splits // _SPLITS_PER_TASK
    )
    output_schema = "path string, line_text string, split long, row long"
    return splits.repartition(num_partitions).mapInArrow(read_splits, output_schema)


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` as UTF-8 to its ``path`` under the new folder ``root``.

    Each file is written to a temporary path and then renamed, so task retries are idempotent.
    """
    root_uri = _normalise_uri(files.sparkSession, root)

    def write_partition(batches):
        filesystem, root_path = fs.FileSystem.from_uri(root_uri)
        for row in _rows(batches):
            target_path = f"{root_path}/{row['path']}"
            temp_path = f"{root_path}/.attempt-{uuid.uuid4().hex}"
            filesystem.create_dir(posixpath.dirname(target_path))
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                file.write(row["content"].encode())
            filesystem.move(temp_path, target_path)
            yield _to_string_batch(path=[row["path"]])

    files.mapInArrow(write_partition, "path string").write.save(
        format="noop", mode="append"
    )


def _normalise_uri(spark: SparkSession, root: str) -> str:
    return re.sub("^s3[an]:", "s3:", SharedPath(spark, root).uri()).rstrip("/")


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the byte position of the first line that starts at or after ``offset``."""
    while 0 < offset < file.size():
        chunk = file.read_at(_LOOK_AHEAD_BYTES, offset - 1)
        if b"\n" in chunk:
            return offset + chunk.index(b"\n")
        offset += len(chunk)
    return min(offset, file.size())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_string_batch(**columns: list[str]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
