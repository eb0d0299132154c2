"""Byte-level BPE encoding and decoding that gives the same ids as the tokenizers library.

Text is cut where the vocabulary's split pattern cuts it, and each distinct
piece is encoded once.  A long run without a split point is encoded in halves:
after that, growing windows around each join are encoded anew until they begin
and end with the tokens that the halves have there.  As every pair of adjacent
tokens then occurs in some direct encoding, the joined ids are those of the
whole run.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The vocabulary's split pattern.  White space is spelled out: libraries differ on U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
LEAF = 2048
KEPT_PIECES = 60_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if visible in Latin-1, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(rest)) for b in range(256)]


class Pieces(dict):
    """Ids of pieces between split points, as little-endian bytes; encoded on first use."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        self.special = {x["content"]: x["id"] for x in whole.get("added_tokens", [])}
        letters = byte_letters()
        self.to_letters = {b: letters[b] for b in range(256)}
        to_byte = {x: b for b, x in enumerate(letters)}
        self.model = Tokenizer.from_str(json.dumps(whole | {"added_tokens": [], "pre_tokenizer": None, "post_processor": None, "truncation": None, "padding": None}))
        vocabulary = whole["model"]["vocab"]
        self.bytes_of = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, k in vocabulary.items():
            self.bytes_of[k] = bytes(to_byte[x] for x in token) if all(x in to_byte for x in token) else token.encode()
        for token, k in self.special.items():
            self.bytes_of[k] = token.encode()
        self.sizes = np.array([len(x) for x in self.bytes_of])
        self.split = regex.compile(SPLIT)
        self.apart = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def __missing__(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.to_letters)
        short = len(letters) <= LEAF
        ids = [x.id for x in self.model.model.tokenize(letters)] if short else self.encode_run(letters)
        found = struct.pack(f"<{len(ids)}I", *ids)
        if short:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = found
        return found

    def encode_run(self, letters: str) -> list[int]:
        """Encode a long run: its parts side by side, then pairs of neighbours joined until one is left."""
        parts = 1 << (len(letters) // LEAF).bit_length()
        cuts = [k * len(letters) // parts for k in range(parts + 1)]
        done = [x.ids for x in self.model.encode_batch([letters[a:b] for a, b in zip(cuts, cuts[1:])])]
        while len(done) > 1:
            done = [self.join(letters, cuts[2 * k], cuts[2 * k + 1], cuts[2 * k + 2], done[2 * k], done[2 * k + 1]) for k in range(len(done) // 2)]
            cuts = cuts[::2]
        return done[0]

    def join(self, letters: str, start: int, cut: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of letters[start:end] from those of its two sides."""
        window = 4
        while True:
            i, j = max(0, len(left) - window), min(len(right), window)
            a, b = cut - int(self.sizes[left[i:]].sum()), cut + int(self.sizes[right[:j]].sum())
            ids = self.model.encode(letters[a:b]).ids
            if (a == start or ids[0] == left[i]) and (b == end or ids[-1] == right[j - 1]):
                return left[:i] + ids + right[j:]
            window *= 2

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers; special tokens in the text keep their id."""
        out, start = [], 0
        for mark in self.apart.finditer(text):
            out += map(self.__getitem__, self.split.findall(text, start, mark.start()))
            out.append(np.uint32(self.special[mark[0]]).astype("<u4").tobytes())
            start = mark.end()
        out += map(self.__getitem__, self.split.findall(text[start:] if start else text))
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@functools.cache
def pieces(path: str) -> Pieces:
    """One per worker process and vocabulary."""
    return Pieces(path)


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_encode(text: Column, path: str | None = None) -> Column:
    """Token ids of whole texts (array of int); null and empty texts give an empty array.

    ``path`` is the tokenizer's JSON file, present on every worker; by default
    the 50k vocabulary in TOKENIZER_DIR.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pieces(path or vocabulary_path())
        for batch in texts:
            found = [known.encode(x.as_py() or "") for x in batch]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return encode(text)


def _id_lists(batch: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each row; none for null."""
    values, at = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_pylist()
    return (values[a:b] for a, b in zip(at, at[1:]))


def bpe_decode(ids: Column, path: str | None = None) -> Column:
    """The text of token ids, special tokens included; null gives an empty text."""

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        known = pieces(path or vocabulary_path())
        return pa.array([known.decode(x.tolist()) for x in _id_lists(batch)], pa.string())

    return decode(ids)


def ids_digest(ids: Column) -> Column:
    """SHA-256 in hex of token ids as little-endian unsigned 32-bit numbers."""

    @F.arrow_udf("string")
    def digest(batch: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(x.astype("<u4").data).hexdigest() for x in _id_lists(batch)], pa.string())

    return digest(ids)
