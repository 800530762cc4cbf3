import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from dialgraph.llm import queries, tokenizing, vbyte
from dialgraph.llm.token_shards import (
    DEFAULT_TOKENIZER,
    read_shard,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    odd_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows, data_dir, sort_rows

SPECIAL_CHARS = [*"aZÉßİΣ's.,!)<|>1中😀́̌  \x85\x1c\x00 \t\n\x0b"]
SPECIAL_CHARS += ["<|endoftext|>", "<|ENDOFTEXT|>", "'re", "Word"]


@cache
def library_and_encoder(name: str = DEFAULT_TOKENIZER):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()
    return Tokenizer.from_str(tokenizer_json), tokenizing.Encoder(tokenizer_json)


def library_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return library_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids


def expected_token_bytes(text: str | None) -> bytes:
    return np.array([*library_ids(text), 1], "<u4").tobytes()


def test_vbyte_separates_control_and_data_streams():
    control, data = vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 12), 0, 0, 0]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_vbyte_round_trip(values):
    assert (
        vbyte.decode(*vbyte.encode(np.array(values, np.uint32)), len(values)).tolist()
        == values
    )


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(SPECIAL_CHARS)).map("".join) | st.text(), max_size=4
    )
)
def test_word_lookup_matches_reference_tokenizer(texts):
    encoder = library_and_encoder(DEFAULT_TOKENIZER)[1]
    assert encoder.is_word_level
    assert [ids.tolist() for ids in encoder.encode(texts)] == [*map(library_ids, texts)]


def test_chunking_and_full_cache_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_BYTES", 3000)
    monkeypatch.setattr(tokenizing, "_SLAB_CHARS", 500)
    texts = [generate_text(1, 900), "", generate_text(2, 20), generate_text(3, 400)]
    encoded = library_and_encoder(DEFAULT_TOKENIZER)[1].encode(texts)
    assert [ids.tolist() for ids in encoded] == [*map(library_ids, texts)]


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    name = "byte_bpe_50k.json"
    text = "Two  spaces,\nand a line."
    encoder = library_and_encoder(name)[1]
    assert not encoder.is_word_level
    assert next(encoder.encode([text])).tolist() == library_ids(text, name)


def test_query_matches_reference_tokenizer(spark):
    docs = sorted(
        (row["doc_id"], expected_token_bytes(row["text"]))
        for row in read_parquet_rows("documents")
    )
    starts = accumulate((len(ids) // 4 for _, ids in docs), initial=0)
    expected = [
        (d, start, len(ids) // 4, zlib.crc32(ids))
        for (d, ids), start in zip(docs, starts)
    ]
    assert_rows(queries.token_files(spark, data_dir("sf0.01")), expected)


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    output_dir = str(tmp_path / "token shards")
    manifest = write_token_shards(
        make_edge_case_documents(spark), output_dir, shard_tokens=50_000
    )
    rows = read_token_shards(spark, output_dir).orderBy("start").collect()
    assert manifest.count() > 1
    assert [row.doc_id for row in rows] == [
        -7,
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        8,
        2**62,
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    expected = sort_rows((row[0], expected_token_bytes(row[1])) for row in odd_rows())
    assert sort_rows((row.doc_id, bytes(row.token_ids)) for row in rows) == expected


def test_consecutive_long_documents_do_not_skew_shard_sizes(spark, output):
    rows = [(n, "apple " * (4000 if 500 <= n < 520 else 9)) for n in range(2000)]
    manifest = write_token_shards(
        make_documents(spark, rows), output, shard_tokens=10_000
    )
    sizes = [row.n_tokens for row in manifest.collect()]
    assert len(sizes) == 10 and max(sizes) <= 10_000 + 4001
    starts = accumulate((text.count(" ") + 1 for _, text in rows[:-1]), initial=0)
    assert_rows(
        read_token_shards(spark, output).select("doc_id", "start"), enumerate(starts)
    )


def test_shard_ranks_ids_by_frequency_and_is_validated_on_read(spark, output):
    docs = make_documents(spark, [(1, "zebra " * 1000 + "apple " * 10)])
    write_token_shards(docs, output)
    (shard,) = Path(output, "shards").iterdir()
    content = shard.read_bytes()
    assert np.frombuffer(content, "<u4", 4, 4).tolist() == [
        3,
        *library_ids("zebra apple"),
        1,
    ]
    assert len(content) < 1011 * 1.25 + 70
    assert [block.lengths.tolist() for block in read_shard(str(shard))] == [[1011]]
    with pytest.raises(FileExistsError):
        write_token_shards(docs, output)
    # Truncate the shard to simulate corruption.
    shard.write_bytes(content[:20])
    with pytest.raises(PythonException, match="manifest"):
        read_token_shards(spark, output).collect()


def test_empty_input(spark):
    assert queries.build_token_index(make_documents(spark, [])).count() == 0
