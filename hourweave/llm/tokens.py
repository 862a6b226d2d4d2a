"""Token ids of whole texts from public tokenizer files, encoded in batches inside Arrow functions."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Longer texts are encoded in parts of about so many characters, where they can be cut safely.
LONG = 1 << 18

#: How byte-level tokenizers split text into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space after a visible character and before another: a new word starts there, whatever stands around it.
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
#: UTF-8 bytes of characters up to U+024F, on whose classes all Unicode versions agree.
_SETTLED = bytes(range(0xCA))


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_safely(text: str, limit: int = LONG) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``limit`` characters; the space stays with what follows."""
    at = 0
    while len(text) - at > limit and (cut := _BOUNDARY.search(text, at + limit)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def _merger(path: str):
    """The tokenizer of a byte-level ``.json`` file in tiktoken, which encodes several times as fast.

    None if the file asks for more than byte-pair merges in the order of the
    ids, so that the two could differ.
    """
    import tiktoken
    from tokenizers.pre_tokenizers import ByteLevel

    with open(path, encoding="utf-8") as file:
        setup = json.load(file)
    model, split = setup["model"], setup["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    marked = any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in setup["added_tokens"])
    if not plain or marked or any(setup[k] for k in ("normalizer", "truncation", "padding")) or model.get("ignore_merges") or model.get("dropout"):
        return None
    pairs = ["".join(pair) if isinstance(pair, list) else pair.replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][pair] for pair in pairs]
    if ids != sorted(set(ids)):
        return None
    # The file writes each byte as a printable character: itself, or the next free one from 256 on.
    shown = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in token): model["vocab"][token] for token in [*byte, *pairs]}
    special = {t["content"]: t["id"] for t in setup["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Encodes UTF-8 texts into little-endian unsigned 32-bit ids, without added special tokens.

    ``.json`` files are read as tokenizers reads them and ``.model`` files by
    sentencepiece; special strings inside texts are treated as the library does
    by default.
    """

    def __init__(self, path: str) -> None:
        self.merger = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.library = lambda texts: model.encode(texts, num_threads=1)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            self.merger = _merger(path)
            self.library = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, text: str) -> bytes:
        return self.merger.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def _by_library(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.library(texts)]

    def _in_parts(self, text: str, quick: bool) -> bytes:
        """Ids of a long text; what can't be cut goes to the library, since tiktoken gives up on long runs of one kind."""
        return b"".join(
            self._merged(part) if quick and len(part) <= 2 * LONG else self._by_library([part])[0] for part in split_safely(text)
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text; those for the library go there in one batch."""
        ids, rest = [b""] * len(texts), []
        for row, text in enumerate(texts):
            quick = self.merger is not None and not text.translate(None, _SETTLED)
            if self.merger and len(text) > LONG:
                ids[row] = self._in_parts(text.decode(), quick)
            elif quick:
                ids[row] = self._merged(text.decode())
            else:
                rest.append(row)
        for row, found in zip(rest, self._by_library([texts[row].decode() for row in rest])):
            ids[row] = found
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and worker process."""
    return Encoder(path)
