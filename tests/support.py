"""Helpers for building small tables and comparing results."""

import io
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialgraph.sources.store import Store, Table
from dialgraph.sources.tables import TABLES


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def corrupt_partition(store: Store, table: Table, partition: int) -> None:
    """Overwrite a partition's files with invalid bytes so that any job reading them fails."""
    files = list(
        Path(store.root).glob(f"tables/{table.name}/*/part={partition}/*.parquet")
    )
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def corrupt_row_groups(store: Store, table: Table, preserved_keys: set) -> float:
    """Corrupt every row group with none of ``preserved_keys`` and return the fraction corrupted.

    Only the lookup column's dictionary page is left intact, because row group pruning reads it.
    """
    corrupted = []
    for file in Path(store.root).glob(f"tables/{table.name}/**/*.parquet"):
        parquet = pq.ParquetFile(file)
        content = bytearray(file.read_bytes())
        for group_index in range(parquet.num_row_groups):
            (keys,) = parquet.read_row_group(group_index, table.order[:1]).columns
            corrupted.append(preserved_keys.isdisjoint(keys.to_pylist()))
            row_group = parquet.metadata.row_group(group_index)
            for chunk in map(
                row_group.column, range(row_group.num_columns * corrupted[-1])
            ):
                start = chunk.dictionary_page_offset or chunk.data_page_offset
                end = start + chunk.total_compressed_size
                start = (
                    chunk.data_page_offset
                    if chunk.path_in_schema == table.order[0]
                    else start
                )
                content[start:end] = b"\xff" * (end - start)
        file.write_bytes(content)
        file.with_name(f".{file.name}.crc").unlink()
    return sum(corrupted) / len(corrupted)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return a sorted list of row tuples. Maps and structs become sorted tuples of entries."""
    arrow = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in arrow.columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return repr(
            [f"{value:.6g}" if isinstance(value, float) else value for value in row]
        )

    return sorted(rows, key=sort_key)


def assert_rows(table: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match ``expected`` in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(table)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, non-nested column types and rows."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for left, right in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(left.type) or left.type == right.type
        ), f"{left} != {right}"
    assert_rows(actual, collect_sorted_rows(expected))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        is_map = all(isinstance(item, tuple) for item in value)
        return tuple(sorted(value)) if is_map else tuple(map(_normalize_value, value))
    return value


def _close(ours, theirs) -> bool:
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-9)
    return ours == theirs
