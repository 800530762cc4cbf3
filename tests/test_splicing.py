"""Tests for each file system's strategy for concatenating part files into a single file."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import accumulate
from pathlib import Path

import pytest

from dialgraph import schemas
from dialgraph.sources import exports, splicing
from dialgraph.sources.files import Files
from tests import samples
from tests.support import assert_rows, make_df


class ConcatFileSystem(Files):
    """Raw local file system (no checksums), which supports HDFS-style concat."""

    def __init__(self, *args):
        super().__init__(*args)
        self._fs = self._fs.getRawFileSystem()


@pytest.fixture(params=["in ranges", "uploaded", "by blocks"])
def method(request, monkeypatch) -> None:
    """Select a concat strategy and block byte reads on the driver; tasks import the module unpatched."""
    monkeypatch.delattr(splicing.ConcatenatedFiles, "chunks")
    monkeypatch.setattr(splicing, "RANGE_BYTES", 16)
    if request.param == "uploaded":
        monkeypatch.setattr(splicing, "is_mounted", lambda url: False)
    if request.param == "by blocks":
        monkeypatch.setattr(splicing, "Files", ConcatFileSystem)


@pytest.fixture
def parts(tmp_path) -> splicing.ConcatenatedFiles:
    paths = [tmp_path / f"part {index}.gz" for index in range(4)]
    sizes = [1000, 1, 0, 77]
    for path, size in zip(paths, sizes):
        path.write_bytes(random.Random(size).randbytes(size))
    return splicing.ConcatenatedFiles(
        [path.as_uri() for path in paths], [0, *accumulate(sizes)]
    )


def read_part_files(folder: Path) -> bytes:
    return b"".join(path.read_bytes() for path in sorted(folder.glob("part*")))


@pytest.mark.parametrize("lines", [[], ["", "", ' a,"b ', "𠮷" * 9, "x", "x"]])
def test_single_file_export_preserves_all_lines(spark, tmp_path, method, lines):
    target = tmp_path / "whole 月+.txt"
    exported = exports.export_single_text(
        samples.make_lines(spark, lines).repartition(9), str(target)
    )
    assert_rows(exported, [(line,) for line in lines])
    assert sorted(target.read_text().splitlines()) == sorted(lines)
    assert [path for path in tmp_path.iterdir() if path.name[0] != "."] == [target]


def test_copy_to_single_file_preserves_part_files(spark, output, method):
    exported = exports.export_csv(
        make_df(spark, schemas.EDGES, samples.EDGES), output, parts=3
    )
    exports.copy_to_single_file(exported, output, f"{output}.csv")
    for path in (output, f"{output}.csv"):
        assert_rows(exports.read_csv(spark, path, schemas.EDGES), samples.EDGES)
    with pytest.raises(FileExistsError):
        exports.copy_to_single_file(exported, output, f"{output}.csv")


def test_single_file_export_supports_viewfs(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.exports.link./out"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    exports.export_single_text(
        samples.make_lines(spark, ["a", "a"]), "viewfs://exports/out/whole"
    )
    assert (tmp_path / "whole").read_text() == "a\na\n"


def test_range_writes_tolerate_reordering_retries_and_stale_output(tmp_path, parts):
    (tmp_path / "whole").write_bytes(b"left by a task that died")
    range_indices = random.Random(0).sample([*range(11)] * 2, 22)
    write = partial(splicing.write_range, parts, tmp_path.as_uri(), 100)
    with ThreadPoolExecutor(4) as pool:
        (name,) = set(pool.map(write, range_indices))
    assert (tmp_path / name).read_bytes() == read_part_files(tmp_path)


def test_each_upload_writes_a_separate_file(tmp_path, parts):
    first, second = (
        tmp_path / splicing.upload_parts(parts, tmp_path.as_uri()) for _ in range(2)
    )
    assert (
        first != second
        and first.read_bytes() == second.read_bytes() == read_part_files(tmp_path)
    )


def test_corrupted_or_truncated_data_fails_task(tmp_path, parts, monkeypatch):
    monkeypatch.setattr(
        splicing.os, "fsync", lambda fd: splicing.os.pwrite(fd, b"??", 5)
    )
    with pytest.raises(OSError, match="not those that were written"):
        splicing.write_range(parts, tmp_path.as_uri(), 100, 0)
    (tmp_path / "part 3.gz").write_bytes(b"cut off")
    with pytest.raises(OSError, match="shorter"):
        splicing.upload_parts(parts, tmp_path.as_uri())


def test_failed_copy_cleans_up_temporary_files(spark, tmp_path):
    def write_parts(folder: str) -> None:
        Path(folder).mkdir()
        raise InterruptedError

    with pytest.raises(InterruptedError):
        splicing.concatenate_parts(spark, str(tmp_path / "whole"), write_parts)
    assert not list(tmp_path.iterdir())
