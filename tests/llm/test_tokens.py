"""Token counts, packing and token files against the tokenizer library itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm import bpe, packing, queries, token_counts, token_files

ODD_TEXTS = ["", " ", "   ", "a  b   c \n d\n\ne\t f", "it's we'RE 'sx ''s", "x<|endoftext|>y <|endoftext|> z",
             "日本語 テキスト。 ñ é ｆｕｌｌ", "é a ́b", "İstanbul ΣΑΣ", "a\x1cb \x85 c\xa0 d", "don't 45a5",
             "longword" * 400, "ΤΟΥΣ ΤΗΣ ΩΣ ΙΗΣΟΥΣ", "\r\n \r\n x", "same text", "same text"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, t, t) for k, t in enumerate(ODD_TEXTS)] + [(None, "no id", ""), (3, None, None), (3, "twice", "")]
    # The extra column clashes with a name that the operators use inside.
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name, small_dir, spark):
    encoder, library = bpe.TextEncoder(bpe.default_vocabulary(name)), Tokenizer.from_file(vocabulary(name))
    texts = ODD_TEXTS + [r[0] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == want.ids, text[:80]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_many_texts_equal_the_library(name):
    encoder, library = bpe.TextEncoder(bpe.default_vocabulary(name)), Tokenizer.from_file(vocabulary(name))
    texts = ODD_TEXTS + ["a new, word. é, new. Σ. x., ,. .", "a\n new\n, 's, we're. \u0301, 12. 1,2, ", "a  new, <|endoftext|>, b<|endoftext|>."] * 2
    got = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode_all(texts)]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_new_words_are_merged_together(monkeypatch):
    alone = []
    one = bpe.PieceEncoder.ids
    monkeypatch.setattr(bpe.PieceEncoder, "ids", lambda self, piece: alone.append(piece) or one(self, piece))
    draw = random.Random(3)
    texts = ["start " + " ".join("".join(draw.choices("aehinorst", k=9)) + draw.choice(["", ",", "."]) for _ in range(500))
             for _ in range(20)]
    encoder = bpe.TextEncoder(bpe.default_vocabulary("byte_bpe_50k.json"))
    assert len(encoder.encode_all(texts)) == 20
    assert alone == ["start"]


def test_every_prefix_count_is_exact(small_dir, spark):
    table = token_counts.PrefixCounts(bpe.default_vocabulary("word_bpe_49k.json"))
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    texts = [t[:40] for t in ODD_TEXTS] + [r[0][:60] for r in spark.read.parquet(
        f"{small_dir}/documents.parquet").select("text").limit(60).collect()]
    for text in texts:
        prefixes = [text[:k] for k in range(len(text) + 1)]
        want = [len(e.ids) for e in library.encode_batch(prefixes, add_special_tokens=False)]
        assert token_counts.counts_at(table.of_text(text)).tolist() == want, text


def test_prefix_counts_do_not_depend_on_length():
    table = token_counts.PrefixCounts(bpe.default_vocabulary("word_bpe_49k.json"))
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    texts = ["ที่นี่มีน้ำและผู้คนมากมายในวันนี้" * 6, "we're\nthey'll,\nit's!!'s\tI'VE\n" * 6, "x!!<|endoftext|>don't" * 5,
             "e\u0323\u0302a\u0301o\u0302\u0323'll" * 9, "\u1112\u1161\u11ab" * 30, "İ'd''re" * 12, "'" * 70 + "ve", "a'll\u0323's\u0302\u0130<|endoftext|>" * 5, "ab" * 40 + "'re"]
    for text in texts:
        prefixes = [text[:k] for k in range(len(text) + 1)]
        want = [len(e.ids) for e in library.encode_batch(prefixes, add_special_tokens=False)]
        assert token_counts.counts_at(table.of_text(text)).tolist() == want, text


def test_prefix_counts_of_moving_marks():
    """Made-up runs of combining marks, which take their order by class and may compose with the letter."""
    table = token_counts.PrefixCounts(bpe.default_vocabulary("word_bpe_49k.json"))
    library, draw = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), random.Random(5)
    marks = "\u0300\u0301\u0302\u0308\u0323\u0327\u031b\u0338\u0345"
    texts = [draw.choice("aeoUIs") + "".join(draw.choices(marks, k=draw.randrange(49, 110))) for _ in range(40)]
    texts += [draw.choice("aeoUI") + "".join(m * draw.randrange(1, 30) for m in draw.choices(marks, k=9)) for _ in range(20)]
    texts += ["".join(draw.choices(["a", "E", "'", "!", *marks[:5], "\u1112", "\u1161", "\u11ab"], k=90)) for _ in range(40)]
    for text in texts:
        want = [len(e.ids) for e in library.encode_batch([text[:k] for k in range(len(text) + 1)], add_special_tokens=False)]
        assert token_counts.counts_at(table.of_text(text)).tolist() == want, ascii(text)
        assert table.growing_counts(text) == want
    long = "a" + marks[1] * 40000
    assert token_counts.counts_at(table.of_text(long))[-1] == len(library.encode(long, add_special_tokens=False).ids)


def test_token_counts_of_odd_rows(spark, odd_docs):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    got = token_counts.prefix_token_counts(odd_docs, bpe.default_vocabulary("word_bpe_49k.json"), limit=5)
    want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids))
            for r in odd_docs.collect()]
    rows = got.collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_bytes, r.n_tokens)) for r in rows)
    assert all(r.over_limit == (r.n_tokens > 5) for r in rows)


def test_packing_covers_every_id_once(spark, odd_docs):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces = packing.pack(odd_docs, bpe.default_vocabulary("word_bpe_49k.json"), length=16).collect()
    spots = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    place = 0
    for sequence, offset, length in spots:
        assert (sequence, offset) == divmod(place, 16)
        place += length
    documents: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        tokens = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(tokens) == p.length
        if p.start == 0:
            documents.setdefault(p.doc_id, []).append([])
        documents[p.doc_id][-1] += tokens
        assert p.continues == (p.start + p.length < p.doc_tokens)
    want: dict = {}
    for r in odd_docs.collect():
        want.setdefault(r.doc_id, []).append([*library.encode(r.text or "", add_special_tokens=False).ids, 2])
    assert {k: sorted(v) for k, v in documents.items()} == {k: sorted(v) for k, v in want.items()}


def test_rank_coding_round_trip():
    rng = np.random.default_rng(3)
    for values in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], rng.integers(0, 70000, 1001)):
        values = np.array(values, "u4")
        control, data = token_files.encode_ranks(values)
        assert len(control) == -(-len(values) // 4)
        assert token_files.decode_ranks(control, data, len(values)).tolist() == values.tolist()


def test_token_files_round_trip(spark, odd_docs):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    unique = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    got = {r.doc_id: r for r in token_files.round_trip(unique, bpe.default_vocabulary("byte_bpe_50k.json")).collect()}
    place = 0
    for r in sorted(unique.collect(), key=lambda r: r.doc_id):
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (got[r.doc_id].start, got[r.doc_id].n_tokens, got[r.doc_id].ids_crc32) == (place, len(ids), crc)
        place += len(ids)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    word, byte = (bpe.default_vocabulary(n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    assert packing.pack(none, word).count() == 0
    assert token_counts.prefix_token_counts(none, word).count() == 0
    assert token_files.round_trip(none, byte).count() == 0


def test_whole_table_queries(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert queries.document_token_counts(spark, small_dir).count() == docs
    assert queries.packed_documents(spark, small_dir).where("start = 0").count() == docs
    assert queries.token_id_files(spark, small_dir).count() == docs
