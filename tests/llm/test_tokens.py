import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hourweave.llm.sequence_packing import pack_documents
from hourweave.llm.token_counts import count_tokens
from hourweave.llm.tokens import Encoder, split_safely, tokenizer_path

ODD = [
    None, "", " ", "a", " a ", "a  b", "a   b \n  c", "x\n y", "x \ny", "\n \n b", "foo,\n\nbar", "don't it's 'll", "été,\nLa ß.",
    "<|endoftext|>", "a<|endoftext|> b <|endoftext|>,", "中文. 中文　a", "tab\tb\r\nc", "1,234 km² ½", "é a b", "_x_ __ y'", "🙂 ok🙂",
]


def texts():
    rng = random.Random(3)
    bits = ["the", " ", " ", " ", ",", ".", "\n", "ing", "É", "'s", "12", "-", "word", "  ", "\t"]
    return ODD + ["".join(rng.choice(bits) for _ in range(rng.randrange(400))) for _ in range(300)] + ["long word, " * 30000, "x" * 20000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_librarys(name):
    known = Tokenizer.from_file(tokenizer_path(name))
    encode = Encoder(tokenizer_path(name)).encode
    for text in texts():
        assert np.frombuffer(encode([(text or "").encode()])[0], "<u4").tolist() == known.encode(text or "", add_special_tokens=False).ids


def test_long_texts_are_cut_where_tokens_stay_the_same():
    known = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for text in texts():
        parts = list(split_safely(text or "", 7))
        assert "".join(parts) == (text or "")
        assert [i for p in parts for i in known.encode(p, add_special_tokens=False).ids] == known.encode(text or "", add_special_tokens=False).ids


def test_long_texts_with_any_character_are_cut():
    encoder, sizes = Encoder(tokenizer_path("byte_bpe_50k.json")), []
    whole = encoder.library
    encoder.library = lambda texts: sizes.extend(map(len, texts)) or whole(texts)
    text = "“long words” 中文, " * 150_000
    assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == whole([text])[0]
    assert len(sizes) > 1 and max(sizes) < 1.1 * (1 << 20)


@pytest.mark.parametrize("unit", [" ", "\n", "x", "é", "말", "\u3000", " \n"])
def test_long_runs(unit):
    text = "Before. " + unit * (2_000_000 // len(unit)) + " after"
    known = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(Encoder(tokenizer_path("byte_bpe_50k.json")).encode([text.encode()])[0], "<u4").tolist() == known


def test_counts(spark):
    import sentencepiece

    rows = spark.createDataFrame([(i, t, -1) for i, t in enumerate(ODD * 2)], "doc_id long, text string, n_tokens int")
    known = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for r in count_tokens(rows, tokenizer_path("byte_bpe_50k.json")).collect():
        text = (ODD * 2)[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(known.encode(text, add_special_tokens=False).ids))
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    for r in count_tokens(rows, tokenizer_path("piece_bpe_32k.model")).collect():
        assert r.n_tokens == len(model.encode((ODD * 2)[r.doc_id] or ""))
    assert count_tokens(rows.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("most", [3, 1024])
def test_packing_is_a_round_trip(spark, most):
    all_texts = texts()
    rows = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(all_texts)], "doc_id long, text string, piece string")
    known = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    packed = pack_documents(rows.repartition(3), tokenizer_path("byte_bpe_50k.json"), 100, 2, most).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        assert 0 < r.length <= 100 and len(r.ids) == 4 * r.length
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc_id, text in enumerate(all_texts):
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        ids = known.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert all(r.length == 100 for r in pieces[1:])
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) <= 100
    least = sum(r.length for r in packed) / 100
    assert len(by_sequence) < least * (1.03 if most > 3 else 1.1) + 3


def test_checksum_and_empty_table(spark, sf001):
    from hourweave.llm.sequence_packing import packed_documents

    rows = packed_documents(spark, sf001)
    first = rows.where("doc_id = 0").orderBy("piece").collect()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id = 0").first().text
    ids = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids + [2]
    assert [r.ids_crc32 for r in first] == [zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in first]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, tokenizer_path("byte_bpe_50k.json")).count() == 0
