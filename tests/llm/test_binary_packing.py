"""Pieces of binary lengths against the tokenizer's own ids; all texts are made up for the test."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from brassworks.llm.binary_packing import binary_pieces, split_documents, write_buckets


def test_lengths_are_the_binary_digits():
    docs, starts, lengths = binary_pieces(np.array([1, 21, 8, 64]), 8)
    assert docs.tolist() == [0, 1, 1, 1, 1, 2] + [3] * 8
    assert starts.tolist() == [0, 0, 8, 16, 20, 0] + list(range(0, 64, 8))
    assert lengths.tolist() == [1, 8, 8, 4, 1, 8] + [8] * 8


def test_every_token_lies_in_one_sequence_of_its_document(spark, tmp_path):
    texts = [" ".join(f"Word{i % 97}, {i}" for i in range(n)) for n in (0, 1, 5, 40, 700, 3)] + [None, "é" * 3000, " \n", "x y " * 20_000]
    rows = [(i, t, 7, "clash", "clash") for i, t in enumerate(texts)] + [(None, "no id", 7, "clash", "clash"), (1, texts[1], 7, "clash", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, start string, ids string").repartition(3)
    write_buckets(split_documents(docs, size=64), str(tmp_path / "buckets"))
    found = spark.read.parquet(str(tmp_path / "buckets")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for i, text, *_ in rows:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        lengths = [64] * (len(ids) // 64) + [n for n in (32, 16, 8, 4, 2, 1) if len(ids) & n]
        for n in lengths:
            part = ids[at : at + n]
            expected.append((i, at, n, zlib.crc32(np.array(part, "<u4").tobytes()), len(ids), 0, part))
            at += n
        assert at == len(ids)
    got = [(r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens, r.offset, r.ids) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert len({r.sequence_id for r in found}) == len(found)


def test_empty_tables_and_wrong_sizes(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert split_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        split_documents(docs, size=100)
