"""Concatenate part files into one file. The driver handles only names and sizes, never contents.

The strategy depends on the file system:

- HDFS reassigns the blocks of the part files to the new file without copying data.
- On a mounted file system, each task copies one byte range to its offset in the output.
- An object store allows only one writer per file, so a single task streams a multipart upload.

Each task reads back its output and verifies the checksum. Retried or speculative tasks are safe:
they write either the same bytes to the same range or a separate file per attempt. The output is
renamed to its target path only once it is complete.
"""

import os
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from dialgraph.shipping import ship_package
from dialgraph.sources.files import Files

# A multiple of the page size, so that no two machines ever write to the same page.
RANGE_BYTES = 128 * 2**20

_BUFFER_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ConcatenatedFiles:
    """A view of multiple files as one contiguous byte stream.

    ``starts`` holds the start offset of each file, followed by the total size.
    """

    urls: Sequence[str]
    starts: Sequence[int]

    @property
    def size(self) -> int:
        return self.starts[-1]

    def chunks(self, start: int, end: int) -> Iterator[bytes]:
        """Yield the byte range ``[start, end)`` one buffer at a time."""
        while start < end:
            index = bisect_right(self.starts, start) - 1
            stop, (fs, path) = min(end, self.starts[index + 1]), _resolve_filesystem(
                self.urls[index]
            )
            with fs.open_input_file(path) as source:
                source.seek(start - self.starts[index])
                while start < stop:
                    if not (chunk := source.read(min(_BUFFER_BYTES, stop - start))):
                        raise OSError(
                            f"{self.urls[index]} is shorter than it should be"
                        )
                    start += len(chunk)
                    yield chunk

    def copy(self, start: int, end: int, sink: BinaryIO | None = None) -> int:
        """Copy a byte range to ``sink``, if given, and return the range's CRC-32."""
        checksum = 0
        for chunk in self.chunks(start, end):
            checksum = zlib.crc32(chunk, checksum)
            if sink is not None:
                sink.write(chunk)
        return checksum


def concatenate_parts(
    spark: SparkSession,
    target: str,
    write_parts: Callable[[str], None],
    folder: str | None = None,
) -> None:
    """Create ``target`` by concatenating the part files ``write_parts`` writes to a directory.

    Pass ``folder`` to reuse existing part files; it is never modified. The parts are then rewritten
    only if concatenation would consume them, as it does on HDFS.
    """
    files = Files(spark, target)
    files.require_absent(target)
    with files.temporary_folder(f"{target}.staging") as staging_dir:
        supports_concat = files.joins_blocks(target)
        if supports_concat or folder is None:
            write_parts(folder := f"{staging_dir}/parts")
        sizes = {name: size for name, size in files.sizes(folder).items() if size}
        if not sizes:
            files.write_text(tmp_path := f"{staging_dir}/whole", "")
        elif supports_concat:
            files.join_blocks(
                [f"{folder}/{name}" for name in sizes], tmp_path := f"{folder}/whole"
            )
        else:
            urls = [files.resolved_url(f"{folder}/{name}") for name in sizes]
            parts = ConcatenatedFiles(urls, [0, *accumulate(sizes.values())])
            tmp_path = f"{staging_dir}/{_copy_on_executors(spark, parts, files.resolved_url(staging_dir))}"
        if (actual_size := files.size(tmp_path)) != sum(sizes.values()):
            raise OSError(
                f"{folder} has {sum(sizes.values())} bytes, but joined they are {actual_size}"
            )
        files.move(tmp_path, target)


def is_mounted(url: str) -> bool:
    """Check whether the URL is on a mounted file system, which supports random-access writes."""
    return url.startswith("file:")


def write_range(
    parts: ConcatenatedFiles, folder_url: str, range_bytes: int, number: int
) -> str:
    """Copy one byte range into the output file shared by all tasks and return the file name."""
    start = number * range_bytes
    url = f"{folder_url}/whole"
    end = min(start + range_bytes, parts.size)
    with os.fdopen(
        os.open(_resolve_filesystem(url)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as sink:
        sink.seek(start)
        checksum = parts.copy(start, end, sink)
        sink.flush()
        os.fsync(sink.fileno())
    _verify_checksum(url, start, end, checksum)
    return "whole"


def upload_parts(parts: ConcatenatedFiles, folder_url: str) -> str:
    """Stream all parts into a file unique to this task attempt and return the file name."""
    file_name = uuid.uuid4().hex
    fs, path = _resolve_filesystem(f"{folder_url}/{file_name}")
    with fs.open_output_stream(path, compression=None) as sink:
        checksum = parts.copy(0, parts.size, sink)
    _verify_checksum(f"{folder_url}/{file_name}", 0, parts.size, checksum)
    return file_name


def _copy_on_executors(
    spark: SparkSession, parts: ConcatenatedFiles, folder_url: str
) -> str:
    if is_mounted(folder_url):
        num_ranges = -(-parts.size // RANGE_BYTES)
        names_df = _run_as_tasks(
            spark, num_ranges, partial(write_range, parts, folder_url, RANGE_BYTES)
        )
    else:
        names_df = _run_as_tasks(spark, 1, lambda _: upload_parts(parts, folder_url))
    return names_df.selectExpr("max(name)").first()[0]


def _run_as_tasks(
    spark: SparkSession, count: int, task: Callable[[int], str]
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"name": [task(index) for index in batch["id"].to_pylist()]}
            )

    ship_package(spark)
    return spark.range(0, count, numPartitions=count).mapInArrow(
        process_partition, "name STRING"
    )


def _verify_checksum(url: str, start: int, end: int, expected_checksum: int) -> None:
    if ConcatenatedFiles([url], [0, end]).copy(start, end) != expected_checksum:
        raise OSError(
            f"bytes {start} to {end} of {url} are not those that were written"
        )


def _resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    # Map the Hadoop-specific s3a and s3n schemes to s3 for PyArrow.
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", url))
