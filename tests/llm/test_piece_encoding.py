import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from hourweave.llm.piece_encoding import decode_pieces, document_pieces, encode_pieces
from hourweave.llm.tokens import tokenizer_path

PATH = tokenizer_path("piece_bpe_32k.model")
ODD = [
    None, "", " ", "  ", "a", "a ", " a", "a  b", "a   \n b", "▁", "a▁b ▁", "tab\tb\r\nc", "a\0b", "한국 말", "中文没有空格", "🙂 ok🙂",
    "　x y", "<s> a </s> <unk>", "<0x41> b", "﻿a", "é é", " " * 100_000, "x" * 20_000, "word, " * 50_000,
]


def texts():
    rng = random.Random(4)
    bits = ["the", " ", " ", "  ", ",", "\n", "ing", "É", "12", "말", "▁", "return", "\t", "🙂"]
    return ODD + ["".join(rng.choice(bits) for _ in range(rng.randrange(300))) for _ in range(300)]


def test_ids_and_texts_equal_the_librarys(spark):
    known = SentencePieceProcessor(model_file=PATH)
    rows = [(i, t, "x", "y") for i, t in enumerate(texts() + ODD)] + [(None, "no id", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, word string")
    encoded = {r.doc_id: r for r in decode_pieces(encode_pieces(docs.repartition(4), PATH), PATH).collect()}
    assert len(encoded) == len(rows)
    for i, text, *_ in rows:
        ids = known.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(encoded[i].ids, "<u4").tolist() == ids
        assert encoded[i].text == known.decode(ids)


def test_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    known = SentencePieceProcessor(model_file=PATH)
    lengths = {r.doc_id: len(known.encode(r.text or "")) + 2 for r in docs.select("doc_id", "text").collect()}
    rows = document_pieces(spark, odd).collect()
    assert len(rows) == docs.count()
    assert all(r.n_tokens == lengths[r.doc_id] for r in rows)
    assert encode_pieces(docs.limit(0), PATH).count() == 0


def test_pieces_over_spaces_are_refused(tmp_path):
    from hourweave.llm.piece_encoding import models

    with open(PATH, "rb") as file:
        content = file.read()
    piece = "a▁b".encode()
    entry = bytes([0x0A, len(piece)]) + piece
    (tmp_path / "made-up.model").write_bytes(content + bytes([0x0A, len(entry)]) + entry)
    with pytest.raises(ValueError, match="reach over a space"):
        models(str(tmp_path / "made-up.model"))
