"""Token alignment against both tokenizer libraries and plain Python, on small made-up texts."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from exprflow.llm import token_alignment
from exprflow.llm.byte_pairs import byte_characters

ODD = [None, "", " ", "  ", "a ", "a  ", "\n\n x", "a  b \n c", "<s> </s><unk> <|endoftext|>", "don't  'tis'", "aaaa" * 40, "x ▁ y", "\x1c\x85 é è \xa0 z", "日本語 text", "a\x00b", "<0x41> A",
       "word " * 3000, "nospace" * 2000]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(texts, files):
    one, other, byte_of = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1]), byte_characters()
    one.encode_special_tokens = True
    spell_a = lambda i: bytes(byte_of[c] for c in one.id_to_token(i))
    spell_b = lambda i: bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode()
    counts, rows = collections.Counter(), []
    for text in texts:
        a, b = (one.encode(f" {text}", add_special_tokens=False).ids, other.encode(text)) if text else ([], [])
        if any(b"".join(map(spell, ids)) != f" {text}".encode() for ids, spell in ((a, spell_a), (b, spell_b))):
            a, b = [], []
        ends_a, ends_b = (np.cumsum([len(spell(i)) for i in ids]).tolist() for ids, spell in ((a, spell_a), (b, spell_b)))
        both = sorted({*ends_a} & {*ends_b})
        links = [(a[ends_a.index(e)], b[ends_b.index(e)]) for e in both] if len(both) < 500 else list(zip(a, b))
        counts.update(links)
        groups = [",".join(str(i) for i, e in zip(a, ends_a) if before < e <= end) + "|" + ",".join(str(i) for i, e in zip(b, ends_b) if before < e <= end)
                  for before, end in zip([0, *both], both)]
        rows.append((len(a), len(b), links, ";".join(groups)))
    most = {b: max(n for (_, other_b), n in counts.items() if other_b == b) for _, b in counts}
    return [(n_a, n_b, len(links), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), groups)
            for n_a, n_b, links, groups in rows]


def test_alignment_equals_the_libraries(spark, files):
    rng = random.Random(2)
    texts = ODD[:-2] + ["".join(rng.choice(" \n\t'aabc12.,!　\x1f\xa0日é<>_ tion the") for _ in range(rng.randrange(40))) for _ in range(600)] + ["word " * 300]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(5)
    definition, model = open(files[0]).read(), open(files[1], "rb").read()
    pairs = token_alignment.count_pairs(rows, definition, model)
    got = token_alignment.aligned(rows, definition, model, pairs).orderBy("doc_id").collect()
    for row, want in zip(got, brute_force(texts, files), strict=True):
        assert tuple(row)[2:] == want, repr(texts[row["doc_id"]])


def test_pieces_of_long_texts_equal_the_library(files):
    pieces, theirs = token_alignment.Pieces(open(files[1], "rb").read()), sentencepiece.SentencePieceProcessor(model_file=files[1])
    texts = [t for t in ODD if t]
    ids, counts = pieces.encode(pa.array([f" {t}" for t in texts]))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == theirs.encode(texts)


@pytest.mark.parametrize("n", [0, 1, 5, 20000])
def test_numbers_are_minimal_and_perfect(n):
    keys = np.random.default_rng(n).permutation(np.arange(n, dtype=np.int64) * 7919 + 3)
    numbers = token_alignment.PairNumbers(keys)
    assert sorted(numbers.find(keys)) == list(range(n))
    assert (numbers.find(keys + 1) == -1).all()
