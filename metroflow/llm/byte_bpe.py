"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece there is exactly one token that can end its encoding. Storing that token for
each prefix gives the encoding by walking back, and lets text be appended or edited without encoding
what stands before the change again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from metroflow.llm.text import release_memory

# How the rank files split a text into the pieces that are encoded on their own.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_PIECES = 200_000  # encodings that a worker keeps, and pairs of tokens; beyond that it starts anew
CACHED_BYTES = 64  # longer pieces seldom repeat and are not kept
SLICE_ROWS = 256  # texts that are encoded before their ids are handed on


@cache
def _short_splitter() -> re.Pattern:
    """SPLIT_PATTERN for texts of 16-bit characters, for which the standard library's matcher is faster."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def members(kind: str) -> str:
        return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(kind + "+", every))

    letters, numbers, spaces = members(r"\p{L}"), members(r"\p{N}"), members(r"\s")
    return re.compile(f" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def split_pieces(text: str) -> list[str]:
    """The pieces of a text that are encoded on their own."""
    if len(text.encode("utf-16-le")) == 2 * len(text):
        return _short_splitter().findall(text)
    return regex.findall(SPLIT_PATTERN, text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (a line each: base64 bytes, blank, id)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes byte strings with a vocabulary whose ids are merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self._finder = None
        self.parts: dict[int, tuple[int, int]] = {}  # the two tokens that a token is merged from
        self.merges: dict[tuple[int, int], int] = {}
        self.valid: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
                if a < rank and b < rank and self._whole(a) and self._whole(b) and self._fit(a, b):
                    self.parts[rank] = a, b
                    self.merges[a, b] = rank
                    break

    def _whole(self, token: int) -> bool:
        """Whether merges lead to the token; no encoding of a longer text holds one without."""
        return token in self.parts or len(self.token_bytes[token]) == 1

    def _fit(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side: no merge across their border comes first.

        Pieces at the border are the last parts of `left` and the first parts of `right`. Each is there
        until the merge that makes it part of a longer one.
        """
        a, a_ends = left, float("inf")
        while True:
            b, b_ends = right, float("inf")
            while True:
                merge = self.merges.get((a, b))
                if merge is not None and merge < a_ends and merge <= b_ends:
                    return False
                if b not in self.parts:
                    break
                b, b_ends = self.parts[b][0], b
            if a not in self.parts:
                return True
            a, a_ends = self.parts[a][1], a

    def finder(self) -> ahocorasick.Automaton:
        """Finds every token in a text in one pass; built once in each process."""
        if self._finder is None:
            self._finder = ahocorasick.Automaton()
            for token, rank in self.ranks.items():
                if self._whole(rank):
                    self._finder.add_word(token.decode("latin-1"), (len(token), rank))
            self._finder.make_automaton()
        return self._finder

    def extend(self, last: list[int], data: bytes, begin: int = 0) -> list[int]:
        """The last token of each prefix of `data`, given those of its first `begin` prefixes."""
        last = last[:begin]
        done, valid = begin, self.valid
        first = max(0, begin + 1 - self.longest)
        for end, (length, token) in self.finder().iter(data[first:].decode("latin-1")):
            end += first
            if end == done:
                start = end + 1 - length
                if start > 0:
                    before = last[start - 1]
                    fits = valid.get((before, token))
                    if fits is None:
                        fits = valid[before, token] = self._fit(before, token)
                    if not fits:
                        continue
                elif start < 0:
                    continue
                last.append(token)
                done += 1
        if done < len(data):
            raise ValueError("the vocabulary lacks a byte")
        return last

    def _tokens(self, last: list[int]) -> list[int]:
        tokens, end = [], len(last)
        while end:
            tokens.append(last[end - 1])
            end -= len(self.token_bytes[tokens[-1]])
        return tokens[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        token = self.ranks.get(piece)
        return [token] if token is not None else self._tokens(self.extend([], piece))


class KnownPieces(dict):
    """Encodings of pieces as packed ids, worked out when first asked for."""

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        code = array("I", self.encoder.encode_piece(data)).tobytes()
        if len(data) <= CACHED_BYTES:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = code
        if len(self.encoder.valid) > 2 * CACHED_PIECES:
            self.encoder.valid.clear()
        return code


class EncodedText:
    """A text with its encoding, to append to and to edit.

    Each piece keeps its prefixes' last tokens. A change re-encodes from the first piece that it can
    alter, and within a piece only from the first changed byte.
    """

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.pieces: list[tuple[int, bytes, list[int]]] = []  # start in the text, bytes, last tokens
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put `text` in the place of the characters from `start` to `end`."""
        self.text = self.text[:start] + text + self.text[end:]
        old = {}
        # A match looks at most three characters past its own start, or one past its end.
        while self.pieces and self.pieces[-1][0] + len(self.pieces[-1][1].decode()) > start - 3:
            at, data, last = self.pieces.pop()
            old[at] = data, last
        at = 0 if not self.pieces else self.pieces[-1][0] + len(self.pieces[-1][1].decode())
        for match in regex.compile(SPLIT_PATTERN).finditer(self.text, at):
            data = match[0].encode()
            before, last = old.get(match.start(), (b"", []))
            same = len(os.path.commonprefix([before, data]))
            self.pieces.append((match.start(), data, self.encoder.extend(last, data, same)))

    def ids(self) -> list[int]:
        return [t for _, data, last in self.pieces
                for t in ([self.encoder.ranks[data]] if data in self.encoder.ranks else self.encoder._tokens(last))]


def encode(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, n_tokens, ids_sha256, decoded_sha256) for every document's whole text.

    `ids` is the list of token ids, as the vocabulary's own library gives without special tokens. The
    digests are of the ids as little-endian unsigned 32-bit integers and of the bytes that the ids
    decode to. Null and empty texts have no tokens.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(KnownPieces(PrefixEncoder(read_ranks(ranks_path))))
    kind = documents.schema[id_col].dataType.simpleString()

    def run(batches):
        release_memory()
        known = shared.value  # stays in the worker from task to task
        code, decode = known.__getitem__, known.encoder.token_bytes.__getitem__
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            ids, tokens, digests, decoded = [], [0], [], []
            for text in batch.column(1).to_pylist():
                packed = b"".join(map(code, split_pieces(text or "")))
                ids.append(packed)
                tokens.append(tokens[-1] + len(packed) // 4)
                digests.append(hashlib.sha256(packed).hexdigest())
                decoded.append(hashlib.sha256(b"".join(map(decode, np.frombuffer(packed, "<u4").tolist()))).hexdigest())
            flat = np.frombuffer(b"".join(ids), "<i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(tokens, pa.int32()), pa.array(flat)),
                 pa.array(np.diff(tokens)), pa.array(digests), pa.array(decoded)],
                names=[id_col, "ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    return encode(documents, ranks_path).drop("ids")
