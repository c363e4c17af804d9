"""Packed token files against plain encoding of whole texts."""

from __future__ import annotations

import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mercato.llm import token_files
from mercato.session import new_run_dir

SCHEMA = "doc_id long, text string, hash string"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def odd_texts() -> list[str]:
    """Texts made up for the test, with every kind of space, mark and control sign."""
    draw = random.Random(5)
    signs = [chr(c) for c in (*range(0, 33), 0x7F, 0x85, 0xA0, 0x301, 0x327, 0x3A3, 0x200B, 0x2028, 0x3000, 0xFEFF)]
    signs += ["é", "İ", "ΑΣ", "ß", "'s", "'LL", "12", "<|endoftext|>", "<|ENDOFTEXT|>", "🙂", "word", "Straße", "ﬁ", "가", "ᄀ", "ᅡ"]
    return ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(3000)]


@pytest.mark.parametrize("bits", [1, 7, 16, 32, 60, 64])
def test_packing_is_exact(bits):
    draw = random.Random(bits)
    for n in (0, 1, 59, 60, 61, 5000):
        ids = np.array([draw.getrandbits(draw.randint(1, bits)) for _ in range(n)], np.uint64)
        assert (token_files.unpack(token_files.pack(ids)) == ids).all()
    assert len(token_files.pack(np.zeros(6000))) == 101


def test_words_have_the_ids_of_whole_texts(vocabulary):
    texts = odd_texts()
    ids, counts = token_files.Encoder(vocabulary, by_word=True)(pa.array(texts))
    whole = [x.ids for x in Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(x) for x in whole]
    assert ids.tolist() == [i for x in whole for i in x]


@pytest.mark.parametrize("by_word", [True, False])
def test_files_hold_all_documents_in_order(spark, vocabulary, by_word):
    texts = odd_texts()[:300]
    rows = [(i * 7 % 1009, text, "x") for i, text in enumerate(texts)]
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, "many words " * 120_000, "x"), (None, "no id", "x"), (2003, "again", "x"), (2003, "again", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    files = token_files.write_tokens(docs, new_run_dir(spark, "test-tokens"), vocabulary, end_id=1, by_word=by_word)
    got = token_files.token_index(spark, files).collect()
    start, want, encoder = 0, [], Tokenizer.from_str(vocabulary)
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_empty_table(spark, vocabulary):
    files = token_files.write_tokens(spark.createDataFrame([], SCHEMA), new_run_dir(spark, "test-tokens"), vocabulary, end_id=1)
    assert files == [] and token_files.token_index(spark, files).count() == 0
