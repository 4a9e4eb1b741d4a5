"""A sink that writes one file per row, which Spark's `binaryFile` format does not support."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadlake.sources import files
from roadlake.sources.scratch import is_shared_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UPLOADS_PER_TASK = 16


def write_objects(
    df: DataFrame, folder: str, read_back: bool = True, is_shared: bool = False
) -> DataFrame:
    """Write each row's `content` to `folder` under its `object_name`, directly from the executors.

    The result replaces `content` with the object's `size_bytes` and `sha256`. If `read_back` is set,
    each object is read back and verified. Writes are lazy and run whenever the result is evaluated, so
    materialize it once. They are idempotent: task retries and reruns overwrite the same objects and leave
    no extra files. On a cluster, a local directory is rejected unless it is shared by all nodes (`is_shared`).
    """
    spark = df.sparkSession
    if not (is_shared or is_shared_path(spark, folder)):
        raise ValueError(
            f"{folder} would be another folder on every executor, unless it is declared to be shared"
        )
    files.make_folder(spark, folder)
    passthrough_fields = [field for field in df.schema if field.name != "content"]
    schema = StructType(
        [
            *passthrough_fields,
            StructField("size_bytes", LongType()),
            StructField("sha256", StringType()),
        ]
    )
    return df.mapInArrow(
        partial(
            _write_batches,
            folder=files.qualify_path(spark, folder),
            read_back=read_back,
        ),
        schema,
    )


def _write_batches(
    batches: Iterator[pa.RecordBatch], folder: str, read_back: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_filesystem(folder)

    def put_object(name: str, content: bytes) -> tuple[int, str]:
        if "/" in name:
            raise ValueError(f"the name {name!r} could reach outside {folder}")
        path = f"{root}/{name}"
        with filesystem.open_output_stream(
            path, compression=None, metadata={"Content-Type": "image/jpeg"}
        ) as output_stream:
            output_stream.write(content)
        if read_back:
            with filesystem.open_input_stream(path, compression=None) as input_stream:
                if input_stream.read() != content:
                    raise OSError(f"{path} does not hold what was written")
        return len(content), hashlib.sha256(content).hexdigest()

    # Object stores have high latency but handle requests in parallel, so each task uploads concurrently.
    with ThreadPoolExecutor(
        1 if filesystem.type_name == "local" else _UPLOADS_PER_TASK
    ) as pool:
        for batch in batches:
            sizes, digests = zip(
                *pool.map(
                    put_object,
                    batch["object_name"].to_pylist(),
                    batch["content"].to_pylist(),
                )
            )
            manifest_batch = batch.drop_columns("content").append_column(
                "size_bytes", pa.array(sizes, pa.int64())
            )
            yield manifest_batch.append_column("sha256", pa.array(digests, pa.string()))


def resolve_arrow_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
