"""Store a tokenised corpus as compact binary shards that a training job can read with only NumPy.

Token ids are replaced by their corpus frequency rank, most frequent first, so that common tokens
take one byte in ``vbyte`` encoding. The output directory contains ``shards/*.svb`` and the Parquet
table ``manifest``, which is written last and lists each shard's ``name``, ``n_docs``, ``n_tokens``
and ``start``.

Shard layout (all numbers little-endian)::

    "SVB1" | uint32 rank count | uint32 token id per rank | blocks until end of file

Block layout::

    uint64 document count, token count, data size in bytes
    int64 doc_id per document | uint8 null flag per document | uint32 token count per document
    control bytes | data bytes
"""

import os
import struct
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from dialgraph.llm import vbyte
from dialgraph.llm.rows import text_or_empty
from dialgraph.llm.tasks import Batches, make_batch_udf, map_batches
from dialgraph.llm.tokenizing import Encoder, get_encoder
from dialgraph.operators.keyed import with_preceding_weight_sum
from dialgraph.sources.files import Files
from dialgraph.sources.workspace import ScratchSpace, save_table, scratch_space

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SHARD_TOKENS = 1 << 25
BLOCK_TOKENS = 1 << 18

_MAGIC = b"SVB1"
_SHARD_HEAD = struct.Struct("<4sI")
_BLOCK_HEAD = struct.Struct("<QQQ")


@dataclass(frozen=True)
class TokenBlock:
    """A block of complete documents: their ids, token counts and concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    token_ids: np.ndarray


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenise all texts, append ``end_id`` to each, and write them in ``doc_id`` order.

    Returns the manifest. ``folder`` must not exist yet and must be accessible to PyArrow on every
    executor. The tokenizer defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. A shard exceeds
    ``shard_tokens`` by at most one document. Each shard is written to a temporary file and renamed
    once complete, and a retried task writes identical bytes.

    A null or empty text is encoded as just ``end_id``. Long texts are encoded in full. Duplicate
    rows are all written; null ids sort last, and a hash of the tokens breaks ties between equal
    ids. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    files = Files(docs.sparkSession, folder)
    files.require_absent(folder)
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    definition = path.read_text(encoding="utf-8")
    vocab_size = max(Encoder(definition).id_count, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)
    with scratch_space(spark, "tokens") as scratch:
        tokenise = partial(
            _tokenise, spark.sparkContext.broadcast(definition), end_id, id_type
        )
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        encoded = map_batches(texts, tokenise, "doc_id BIGINT, ids BINARY")
        # The serial makes the key unique, so a shard boundary can fall between duplicate rows.
        sort_key = F.struct(
            col("doc_id").isNull().alias("is_last"),
            zeroifnull("doc_id").alias("doc_id"),
            xxhash64("ids").alias("content"),
            monotonically_increasing_id().alias("serial"),
        )
        n_tokens = (octet_length("ids") / id_type.itemsize).cast("long")
        staged = scratch.save(
            encoded.withColumns({"place": sort_key, "n_tokens": n_tokens}), "zstd"
        )
        by_rank, token_count = _ids_by_frequency(
            staged.select("doc_id", "ids"), id_type, vocab_size
        )
        tokens_per_core = max(
            BLOCK_TOKENS, token_count // spark.sparkContext.defaultParallelism + 1
        )
        partitioned = _partition_into_shards(
            staged, min(shard_tokens, tokens_per_core), scratch
        )
        write = partial(_write_shard, f"{files.url(folder)}/shards", by_rank, id_type)
        shards = map_batches(
            partitioned, write, "name STRING, n_docs BIGINT, n_tokens BIGINT"
        )
        start = F.sum("n_tokens").over(Window.orderBy("name")) - col("n_tokens")
        return save_table(shards.withColumn("start", start), f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read shards as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's offset in the global token stream. ``token_ids`` contains the
    tokenizer's ids as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    read = partial(_read_shards, f"{Files(spark, folder).url(folder)}/shards")
    return map_batches(
        manifest.repartition(max(1, manifest.count())),
        read,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY",
    )


def read_shard(url: str) -> Iterator[TokenBlock]:
    """Decode and yield a shard's blocks one at a time. Does not require a Spark session."""
    file_system, path = FileSystem.from_uri(url)
    with file_system.open_input_stream(path) as stream:

        def read_array(count: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                stream.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        magic, rank_count = _SHARD_HEAD.unpack(stream.read(_SHARD_HEAD.size))
        if magic != _MAGIC:
            raise ValueError(f"{url} is not a token shard")
        by_rank = read_array(rank_count, "<u4")
        while header := stream.read(_BLOCK_HEAD.size):
            n_docs, n_tokens, data_size = _BLOCK_HEAD.unpack(header)
            doc_ids, is_null, lengths = (
                read_array(n_docs, "<i8"),
                read_array(n_docs, "?"),
                read_array(n_docs, "<u4"),
            )
            control, data = read_array(vbyte.control_size(n_tokens), "u1"), read_array(
                data_size, "u1"
            )
            token_ids = by_rank.take(vbyte.decode(control, data, n_tokens))
            yield TokenBlock(
                pa.array(doc_ids, mask=is_null), lengths.astype(np.int64), token_ids
            )


def _tokenise(
    definition: Broadcast, end_id: int, id_type: np.dtype, batches: Batches
) -> Batches:
    encoder = get_encoder(definition.value)
    end_bytes = np.array(end_id, id_type).tobytes()
    for batch in batches:
        encoded = encoder.encode(text.as_py() for text in batch["text"])
        ids = pa.array(
            (ids.astype(id_type).tobytes() + end_bytes for ids in encoded), pa.binary()
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _ids_by_frequency(
    staged: DataFrame, id_type: np.dtype, vocab_size: int
) -> tuple[np.ndarray, int]:
    """Return the observed token ids, most frequent first, and the total token count."""

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for block in _blocks(batches, id_type):
            counts += np.bincount(block.token_ids, minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})

    partial_counts = map_batches(staged, count_tokens, "id BIGINT, count BIGINT")
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ranked = totals.sort_by([("count", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype("<u4"), int(ranked["count"].to_numpy().sum())


def _partition_into_shards(
    staged: DataFrame, shard_tokens: int, scratch: ScratchSpace
) -> DataFrame:
    """Repartition documents by start offset into one sorted partition per ``shard_tokens`` tokens.

    Shard boundaries are computed from token counts alone, and only the first sort key of each shard
    is collected to the driver.
    """
    ranges = staged.select("place", "n_tokens").repartitionByRange("place")
    ranges = scratch.save(ranges.withColumn("range", spark_partition_id()))
    with_offsets = with_preceding_weight_sum(
        ranges, [], col("range"), "place", col("n_tokens")
    )
    shards = with_offsets.groupBy(expr(f"weight_before div {shard_tokens}")).agg(
        F.min("place")
    )
    boundaries = sorted(tuple(sort_key) for _, sort_key in shards.collect())
    shard_udf = make_batch_udf(
        staged.sparkSession, partial(_assign_shard_numbers, boundaries), "INT"
    )
    with_shard = staged.withColumn("shard", shard_udf(col("place")))
    partitioned = with_shard.repartitionById(max(1, len(boundaries)), col("shard"))
    return partitioned.sortWithinPartitions("place").select("doc_id", "ids")


def _assign_shard_numbers(firsts: list[tuple], places: list[dict]) -> list[int]:
    return [bisect_right(firsts, tuple(sort_key.values())) - 1 for sort_key in places]


def _blocks(batches: Batches, id_type: np.dtype) -> Iterator[TokenBlock]:
    """Group staged documents into blocks of about ``BLOCK_TOKENS``, ignoring batch boundaries."""
    buffer, n_tokens = [], 0
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            buffer.append((doc_id, np.frombuffer(ids.as_py(), id_type)))
            n_tokens += len(buffer[-1][1])
            if n_tokens >= BLOCK_TOKENS:
                yield _build_block(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield _build_block(buffer)


def _build_block(docs: Iterable[tuple[int | None, np.ndarray]]) -> TokenBlock:
    doc_ids, ids = zip(*docs)
    return TokenBlock(
        pa.array(doc_ids, pa.int64()), np.array([*map(len, ids)]), np.concatenate(ids)
    )


def _write_shard(
    url: str, by_rank: np.ndarray, id_type: np.dtype, batches: Batches
) -> Batches:
    blocks = _blocks(batches, id_type)
    if (first_block := next(blocks, None)) is None:
        return
    rank_by_id = np.zeros(by_rank.max() + 1, np.uint32)
    rank_by_id[by_rank] = np.arange(len(by_rank))
    file_system, folder = FileSystem.from_uri(url)
    file_system.create_dir(folder)
    name = f"{TaskContext.get().partitionId():08d}.svb"
    n_docs = 0
    n_tokens = 0
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(_SHARD_HEAD.pack(_MAGIC, len(by_rank)) + by_rank.tobytes())
        for block in chain([first_block], blocks):
            stream.write(_encode_block(block, rank_by_id))
            n_docs, n_tokens = n_docs + len(block.lengths), n_tokens + len(
                block.token_ids
            )
    file_system.move(temp_path, f"{folder}/{name}")
    yield pa.record_batch({"name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]})


def _encode_block(block: TokenBlock, rank_by_id: np.ndarray) -> bytes:
    control, data = vbyte.encode(rank_by_id.take(block.token_ids))
    arrays = (
        block.doc_ids.fill_null(0).to_numpy().astype("<i8"),
        block.doc_ids.is_null().to_numpy(zero_copy_only=False),
        block.lengths.astype("<u4"),
        control,
        data,
    )
    header = _BLOCK_HEAD.pack(len(block.lengths), len(block.token_ids), len(data))
    return b"".join([header, *(array.tobytes() for array in arrays)])


def _read_shards(url: str, manifest: Batches) -> Batches:
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        start = shard["start"]
        for block in read_shard(f"{url}/{shard['name']}"):
            ends = np.cumsum(block.lengths)
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids,
                    "start": start + ends - block.lengths,
                    "n_tokens": block.lengths,
                    "token_ids": [
                        ids.tobytes() for ids in np.split(block.token_ids, ends[:-1])
                    ],
                }
            )
            start += len(block.token_ids)
        if start != shard["start"] + shard["n_tokens"]:
            raise ValueError(
                f"{shard['name']} does not hold the tokens that the manifest lists"
            )
