"""List and read whole files from a directory tree on the executors.

Spark's built-in file sources skip empty files and names that start with an underscore or a
dot, such as ``__init__.py``. Comparisons must include those files, so the tree is traversed with
PyArrow's filesystem API, one level per Spark job.
"""

import os
import sys
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.plans.parallel import repartition_by_row_count
from basketloom.plans.scratch import store, store_with_metrics

_FOLDERS_PER_TASK = 200
_FILES_PER_TASK = 5000

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_directory(
    spark: SparkSession, directory: str, extension: str = ""
) -> DataFrame:
    """Recursively read the files with the given extension as ``(file_path, file_text)``.

    Paths are relative to the directory. Text is decoded as UTF-8 with invalid bytes replaced, and
    is null if the file can't be read.
    """
    root = directory if "://" in directory else os.path.abspath(directory)
    folders = spark.range(1).select(F.lit("").alias("file_path"))
    folder_count = 1
    files_by_level, file_count = [], 0
    while folder_count:
        entries = repartition_by_row_count(
            folders, folder_count, _FOLDERS_PER_TASK, "file_path"
        ).mapInArrow(
            partial(_list_folders, root), "file_path STRING, is_folder BOOLEAN"
        )
        is_folder = F.col("is_folder")
        level_entries, metrics = store_with_metrics(
            entries.where(is_folder | F.col("file_path").endswith(extension)),
            folders=F.count_if(is_folder),
            files=F.count_if(~is_folder),
        )
        files_by_level.append(level_entries.where(~is_folder))
        folders = level_entries.where(is_folder)
        folder_count = metrics["folders"]
        file_count += metrics["files"]

    files = repartition_by_row_count(
        reduce(DataFrame.union, files_by_level),
        file_count,
        _FILES_PER_TASK,
        "file_path",
    )
    return store(
        files.mapInArrow(
            partial(_read_files, root), "file_path STRING, file_text STRING"
        )
    )


def _list_folders(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(root)
    for folder in _iter_paths(batches):
        entries = filesystem.get_file_info(fs.FileSelector(f"{base_path}/{folder}"))
        paths = [f"{folder}/{entry.base_name}".lstrip("/") for entry in entries]
        folder_flags = [entry.type == fs.FileType.Directory for entry in entries]
        if entries:
            yield pa.record_batch({"file_path": paths, "is_folder": folder_flags})


def _read_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(root)
    for path in _iter_paths(batches):
        try:
            with filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                text = stream.read().decode("utf-8", errors="replace")
        except OSError:
            text = None
        yield pa.record_batch(
            {"file_path": [path], "file_text": pa.array([text], pa.string())}
        )


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    for batch in batches:
        yield from batch["file_path"].to_pylist()
