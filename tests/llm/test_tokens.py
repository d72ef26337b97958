"""Token ids, counts, files and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import io
import itertools
import tracemalloc
import uuid
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recaudo.llm import packing, token_counts, token_files, tokens
from recaudo.llm.tokens import TextEncoder, encoder, tokenizer_file
from recaudo.session import run_folder

ODD = [None, "", " ", "  two  spaces ", "\n\n a\tb\r\n", "I'll say it's 12,345.67!", "don't<|endoftext|>stop", "\0zero\0",
       "año Ünï ßtraße", "日本語 テキスト", "🙂🙂 emoji‍", "x" * 5_000, "a b " * 3_000, " nbsp wide", "word, word. (word)"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" '.,\nabcst019é")))))
def test_ids_equal_the_librarys(library, texts):
    assert [ids.tolist() for ids in encoder(tokenizer_file()).encode(texts)] == [ids_of(library, t) for t in texts]


def test_counts_and_cache(spark, table, library, prose):
    texts = dict(enumerate([*ODD, prose(1, 3_000), prose(1, 3_000)]))
    cache = run_folder(spark, "test-counts")
    want = sorted((key, len((text or "").encode()), len(ids_of(library, text))) for key, text in texts.items())
    assert sorted(map(tuple, token_counts.count_tokens(table(texts.items()), tokenizer_file(), cache).collect())) == want
    stored = spark.read.parquet(cache).count()
    assert stored == len({text or "" for text in texts.values()})
    again = token_counts.count_tokens(table([*texts.items(), (None, "new text"), (2, " ")]), tokenizer_file(), cache)
    assert again.count() == len(texts) + 2
    assert spark.read.parquet(cache).count() == stored + 1
    assert token_counts.count_tokens(table([]), tokenizer_file(), cache).count() == 0


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=1024), st.integers(1, 32))
def test_blocks_give_back_their_ids(ids, bits):
    values = np.array(ids, np.uint32) >> np.uint32(32 - bits)
    assert token_files.unpack_block(token_files.pack_block(values) + b"more", len(values)).tolist() == values.tolist()


def test_files_give_back_any_range():
    rng = np.random.default_rng(3)
    documents = [rng.integers(0, 50_000, n).astype(np.uint32) for n in (1, 5_000, 1024, 1, 2_047)]
    sink = io.BytesIO()
    writer = token_files.FileWriter(sink)
    writer.add([None, 4], documents[:2])
    writer.add([7, 7, 9], documents[2:])
    writer.close()
    reader = token_files.FileReader(pa.BufferReader(sink.getvalue()))
    flat = np.concatenate(documents)
    assert reader.keys == [None, 4, 7, 7, 9]
    for start, end in ((0, len(flat)), (1023, 1025), (1024, 2048), (5, 5), (len(flat) - 1, len(flat))):
        assert reader.ids(start, end).tolist() == flat[start:end].tolist()


def test_token_files_hold_all_documents_in_order(spark, table, library, prose):
    texts = {3 * key: text for key, text in enumerate([*ODD, *[prose(i, 700) for i in range(20)]])}
    folder = run_folder(spark, f"test-files-{uuid.uuid4().hex}")
    files = token_files.write_token_files(table(texts.items()), folder, tokenizer_file())
    rows = token_files.read_token_files(files, folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    at = 0
    for row in rows:
        ids = [*ids_of(library, texts[row.doc_id]), 2]
        assert (row.start, row.n_tokens) == (at, len(ids))
        assert bytes(row.ids) == np.array(ids, "<u4").tobytes()
        at += len(ids)
    empty = run_folder(spark, "test-no-files")
    assert token_files.read_token_files(
        token_files.write_token_files(table([]), empty, tokenizer_file()), empty).count() == 0


def test_encoder_remembers_words_once():
    """What a worker keeps grows by the words themselves, not by the parts they were merged from as well."""
    encoder = TextEncoder(tokenizer_file())
    words = ["".join(letters) for letters in itertools.islice(itertools.product("bdfgklmnprst", repeat=5), 40_000)]
    encoder.encode(["a first text"])
    tracemalloc.start()
    try:
        encoder.encode([" ".join(words)])
        kept = tracemalloc.take_snapshot().filter_traces([tracemalloc.Filter(True, tokens.__file__)])
    finally:
        tracemalloc.stop()
    assert sum(trace.size for trace in kept.traces) < 250 * len(words)


def test_packing_keeps_each_token_once(table, library, prose):
    texts = dict(enumerate([*ODD, *[prose(i, 37 * i % 900 + 1) for i in range(200)]]))
    rows = packing.pack_documents(table(texts.items()).coalesce(2), tokenizer_file()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for key, text in texts.items():
        ids = np.array([*ids_of(library, text), 0], "<u4")
        own = sorted(pieces[key], key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == ids.tobytes()
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    for own in sequences.values():
        at = 0
        for row in sorted(own, key=lambda r: r.offset):
            assert row.offset == at and row.length > 0
            at += row.length
        assert at <= 1024
    full = sum(sum(r.length for r in own) == 1024 for own in sequences.values())
    assert full >= len(sequences) - 2


def test_packing_balances_cost():
    """Of sequences with room, a document goes to the cheapest."""
    packer = packing.Packer(100, 50.0, 0)
    assert packer.cost(50) == 100
    # Costs after the first two are 132 and 100, then 132 and 172, so the 30 joins the 60.
    pieces = packer.pack([60, 50, 40, 30, 20])
    assert [(p[0], p[3], p[4]) for p in pieces[:4]] == [(0, 0, 0), (1, 1, 0), (2, 1, 50), (3, 0, 60)]


def test_packing_of_odd_tables(table):
    assert packing.pack_documents(table([]), tokenizer_file()).count() == 0
    rows = packing.pack_documents(table([(None, None), (None, ""), (1, "a"), (1, "a")]), tokenizer_file())
    assert rows.agg(F.sum("length")).first()[0] == 6
    assert rows.select(F.crc32("ids").alias("c")).where(F.col("c") == zlib.crc32(bytes(4))).count() == 2
