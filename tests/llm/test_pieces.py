"""SentencePiece ids and spans against the library itself."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from gridstats.llm.pieces import NORMALIZER, PieceEncoder, encoded_texts, fields, load_pieces

# Texts made up to meet every rule: runs of spaces, signs that look like pieces, ligatures, joined and full-width letters.
BITS = ["a", "the", " ", "  ", "\n", "\t", "é", "日本", "\x00", "▁", "<s>", "<0x41>", "½", "🎉", "é", "ﬁ", "Ａ", "​", "　", "�"]


@pytest.fixture(scope="module")
def model():
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sized(number, value):
    out, n = bytes([number << 3 | 2]), len(value)
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n]) + value


def texts(n=1500):
    rng = random.Random(5)
    odd = lambda: chr(rng.choice([rng.randrange(32, 0x3000), rng.randrange(0xF900, 0xFFFD)]))
    return ["".join(rng.choice(BITS) if rng.random() < 0.8 else odd() for _ in range(rng.randint(0, 12))) for _ in range(n)]


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
def test_ids_are_those_of_the_library(model, rules):
    if rules:
        own = sentencepiece.SentencePieceNormalizer(rule_name=rules, add_dummy_prefix=True, remove_extra_whitespaces=True, escape_whitespaces=True)
        model += sized(NORMALIZER, next(v for n, v in fields(own.serialized_model_proto()) if n == NORMALIZER))
    encoder, library = PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in texts():
        ids, begins, ends = encoder.encode(text.encode())
        assert ids.tolist() == library.encode(text)
        assert encoder.decode(ids) == library.decode(library.encode(text))
        assert (begins <= ends).all() and (begins[1:] >= begins[:-1]).all()
        if rules:
            assert encoder.rewritten(text.encode())[0].decode() == own.normalize(text)
        else:  # every byte belongs to one piece
            assert b"".join(text.encode()[a:b] for a, b in zip(begins, ends)) == text.encode()


def test_spans_lead_back_to_the_original(model):
    own = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True, escape_whitespaces=True)
    encoder = PieceEncoder(model + sized(NORMALIZER, next(v for n, v in fields(own.serialized_model_proto()) if n == NORMALIZER)))
    text = "Ａé ½  x".encode()
    ids, begins, ends = encoder.encode(text)
    found = [(encoder.whole.id_to_piece(int(i)), text[a:b].decode()) for i, a, b in zip(ids, begins, ends)]
    assert found == [("▁A", "Ａ"), ("é", "é"), ("▁", " "), ("1", "½"), ("⁄", "½"), ("2", "½"), ("▁x", "  x")]


def test_long_texts_are_cut_without_a_trace(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    long = ["wind and  sun " * 120_000, " " * 1_500_000 + "a", "a" * 1_200_000]
    rows = [(i, t, "x") for i, t in enumerate([*long, None, "", " ", "twice", "twice"])] + [(None, "no id", "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    got = {(r.doc_id): r for r in encoded_texts(table, model).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        want = library.encode(text or "")
        assert got[i].ids == want and got[i].decoded == library.decode(want)
    assert encoded_texts(table.limit(0), model).count() == 0
