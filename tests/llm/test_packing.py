"""Packing: exact round trip of token ids, tight sequences, odd texts."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from yardline.llm.packing import best_fit, pack_documents
from yardline.llm.tokens import byte_bpe_encoder, tokenizer_folder


@pytest.fixture(scope="module")
def tokenizer():
    plain = Tokenizer.from_file(f"{tokenizer_folder()}/byte_bpe_50k.json")
    return lambda text: plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "text", ["", "It's 12 o'clock", "a b c\x85d\x1ce", "漢字 🙂 é é", "<|endoftext|>", "one <|endoftext|>two", " " * 1_200_000 + "x", "\n" * 20_000, "ab" * 50_000]
)
def test_fast_encoder_gives_the_tokenizer_files_ids(tokenizer, text):
    assert list(byte_bpe_encoder(tokenizer_folder())(text)) == tokenizer(text)


def test_best_fit_fills_the_fullest_bin_with_room():
    bins = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert sorted(map(sorted, bins)) == [[0, 2], [1, 3, 4]]


def test_pieces_round_trip(odd_documents, tokenizer):
    rows = pack_documents(odd_documents, tokenizer_folder(), keep_ids=True, fan_in=2).collect()
    documents = {}
    for row in rows:
        at = 0
        for piece in row.pieces:
            assert piece.offset == at and piece.length == len(piece.ids)
            assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, dtype="<u4").tobytes())
            documents.setdefault(piece.doc_id, []).append((piece.start, piece.ids))
            at += piece.length
        assert at == row.filled <= 1024
    want = {}
    for doc in odd_documents.collect():
        want.setdefault(doc.doc_id, []).append([*tokenizer(doc.text or ""), 2])
    for doc_id, texts in want.items():
        assert sum(len(ids) for _, ids in documents[doc_id]) == sum(map(len, texts))
        if len(texts) == 1:
            assert [i for _, ids in sorted(documents[doc_id]) for i in ids] == texts[0]


def test_few_sequences_over_many_tasks(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('a b ', int(id * 7919 % 500)) as text").repartition(3)
    packed = pack_documents(docs, tokenizer_folder(), fan_in=2)
    tokens, sequences = packed.selectExpr("sum(filled)", "count(*)").first()
    sizes = [r.length for r in packed.selectExpr("inline(pieces)").collect()]
    assert sum(sizes) == tokens
    assert sequences <= 1.015 * len(best_fit(np.array(sizes), 1024))  # against packing all pieces in one place
    assert packed.select("sequence_id").distinct().count() == sequences
    assert packed.selectExpr("inline(pieces)").select("doc_id").distinct().count() == 4000


def test_like_documents_lying_together_are_packed_with_others(spark):
    docs = spark.range(0, 4167, 1, 1).selectExpr("id as doc_id", "repeat(' a', if(id < 1667, 599, 399)) as text")
    packed = pack_documents(docs, tokenizer_folder(), window_tokens=200_000)
    sizes = [r.length for r in packed.selectExpr("inline(pieces)").collect()]
    assert sorted(set(sizes)) == [400, 600] and len(sizes) == 4167
    assert packed.count() <= 1.01 * len(best_fit(np.array(sizes), 1024))


def test_no_documents(odd_documents):
    assert pack_documents(odd_documents.limit(0), tokenizer_folder()).count() == 0
