import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelane.llm.packing import cut_pieces, hilbert_key, pack_documents, packed_documents
from farelane.llm.token_counts import count_tokens, document_token_counts, fitting_prefix, prefix_counts, tokens_in_prefix
from farelane.llm.token_files import read_token_files, token_file_round_trip, write_token_files
from farelane.llm.tokens import DEFAULT_TOKENIZER, chunks, encode, load
from farelane.llm.word_packing import pack, unpack
from farelane.session import new_work_dir
from tests.llm.conftest import TEXTS


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab Z1\n\t\x00\x1c\u00a0\u3000'.s<|>é*#²"), max_size=30))
def test_chunks_give_the_ids_of_the_whole_text(text):
    assert "".join(chunks(text)) == text
    assert np.frombuffer(encode(text), "<u4").tolist() == ids(load(DEFAULT_TOKENIZER), text)


def test_every_short_cut_letter_gives_the_library_ids(tokenizer):
    for letter in filter(str.isalpha, map(chr, range(0x600))):
        word = f" a{letter}b"
        assert np.frombuffer(encode(word), "<u4").tolist() == ids(tokenizer, word)


def test_counts_equal_the_library(spark, odd, tokenizer):
    rows = spark.read.parquet(f"{odd}/documents.parquet").collect()
    want = Counter((r.doc_id, len((r.text or "").encode()), n := len(ids(tokenizer, r.text)), n > 1024) for r in rows)
    assert Counter(tuple(r)[:4] for r in document_token_counts(spark, odd).collect()) == want


def test_every_prefix_has_its_exact_count(tokenizer):
    text = "Don't count  twice,\nsays the über-long wordlist: 12345 <|endoftext|> end. "
    ends, counts = prefix_counts(text)
    for length in range(len(text) + 1):
        if "<" not in text[:length] or length >= text.index(">") + 1:  # a cut special string is ordinary text
            assert tokens_in_prefix(text, ends, counts, length) == len(ids(tokenizer, text[:length]))
    for budget in range(counts[-1] + 2):
        fits = fitting_prefix(ends, counts, budget)
        assert len(ids(tokenizer, text[:fits])) <= budget


def test_prefix_ledger_covers_odd_rows(spark, odd_docs):
    rows = count_tokens(odd_docs).collect()
    assert len(rows) == len(TEXTS)
    assert all((r.prefix_tokens or [0])[-1] == r.n_tokens for r in rows)
    assert count_tokens(odd_docs.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, (1 << 60) - 1)), max_size=3000))
def test_word_packing_round_trip(values):
    array = np.array(values, np.uint64)
    words, blocks = pack(array)
    assert unpack(words, len(array)).tolist() == values
    for k, start in enumerate(blocks.tolist()):  # every block can be read alone
        end = blocks[k + 1] if k + 1 < len(blocks) else len(words)
        part = values[k * 1024 : (k + 1) * 1024]
        assert unpack(words[start:end], len(part)).tolist() == part


def test_small_values_share_words():
    assert len(pack(np.ones(1024, np.uint64))[0]) == 18


def test_token_files_hold_all_ids_in_order(spark, sf01, tokenizer):
    rows = sorted(spark.read.parquet(f"{sf01}/documents.parquet").collect(), key=lambda r: r.doc_id)
    all_ids = [ids(tokenizer, r.text) + [2] for r in rows]
    starts = [0, *accumulate(map(len, all_ids))]
    want = {(r.doc_id, s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for r, s, i in zip(rows, starts, all_ids)}
    assert set(map(tuple, token_file_round_trip(spark, sf01).collect())) == want


def test_token_files_of_odd_rows(spark, odd_docs, tokenizer):
    for docs, texts in ((odd_docs, TEXTS), (odd_docs.limit(0), [])):
        write_token_files(docs, folder := new_work_dir(spark, "token-files-test"))
        rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
        assert [r.start for r in rows] == [0, *accumulate(r.n_tokens for r in rows)][: len(rows)]
        assert [r.doc_id for r in rows] == sorted([r[0] for r in texts], key=lambda i: (i is not None, i))
        assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter((i, np.array([*ids(tokenizer, t), 2], "<u4").tobytes()) for i, t in texts)


def check_packing(rows, want):
    """Pieces make up every document, and sequences are gapless and unpadded."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *accumulate(n for _, n in pieces)][:-1]
        length = sum(n for _, n in pieces)
        assert length <= 1024 and length & (length - 1) == 0
    assert sum(len(r.ids) // 4 for r in rows) == sum(len(i) * n for (_, i), n in want.items())
    starts = Counter((r.doc_id, r.doc_tokens) for r in rows if r.start == 0)
    assert starts == Counter({k: n for k, n in Counter((d, len(i)) for (d, i), m in want.items() for _ in range(m)).items()})


def test_packing_loses_no_id(spark, odd_docs, tokenizer):
    rows = pack_documents(odd_docs).collect()
    want = Counter((i, tuple(ids(tokenizer, t) + [0])) for i, t in TEXTS)
    check_packing(rows, want)
    long = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == 7)
    assert b"".join(x for _, x in long) == np.array(next(i for d, i in want if d == 7), "<u4").tobytes()
    assert pack_documents(odd_docs.limit(0)).count() == 0


def test_packed_query_checksums(spark, sf01, tokenizer):
    want = {r.doc_id: ids(tokenizer, r.text) + [0] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = packed_documents(spark, sf01).collect()
    for r in rows:
        piece = want[r.doc_id][r.start : r.start + r.length]
        assert (zlib.crc32(np.array(piece, "<u4").tobytes()), len(piece), r.doc_tokens) == (r.ids_crc32, r.length, len(want[r.doc_id]))
    assert sum(r.length for r in rows) == sum(map(len, want.values()))


def test_pieces_of_a_small_stream():
    documents = [("a", bytes(range(4 * 5))), ("b", bytes(4 * 6))]
    pieces = [(k, s, len(i) // 4, t, q, o) for k, s, i, t, q, o in cut_pieces(iter(documents), 4)]
    assert pieces == [
        ("a", 0, 4, 5, 0, 0), ("a", 4, 1, 5, 1, 0), ("b", 0, 3, 6, 1, 1), ("b", 3, 2, 6, 2, 0), ("b", 5, 1, 6, 3, 0),
    ]


def test_hilbert_key_visits_neighbours():
    side = np.arange(8)
    points = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    keys = hilbert_key(points, 3)
    assert sorted(keys.tolist()) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_neighbours_on_the_curve_are_alike(spark, sf01):
    """Sequences mix fewer languages than random ones would."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    mixed = packed_documents(spark, sf01).join(docs, "doc_id").groupBy("sequence_id").agg(F.countDistinct("lang").alias("n"))
    assert mixed.agg(F.avg("n")).first()[0] < 1.4
