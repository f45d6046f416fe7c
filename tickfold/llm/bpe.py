"""Byte-pair encoding and decoding with a ``tokenizers`` vocabulary file.

Handles vocabularies whose words end in a suffix, that lower-case their input
and drop white space.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What the vocabulary's split pattern takes as white space; Python's own idea
# of it also has the four separators below.
SPACES = "\t\n\x0b\x0c\r \x85\xa0  -     　"
NOT_SPACES = regex.compile("[\x1c-\x1f]")
CHUNK = regex.compile(f"[^{SPACES}]+")
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+")
WORD_END = "\n"  # stands for the word-end suffix; no byte is spelt so
MEMO = 200_000  # pairs of tokens to remember
MEMO_BYTES = 160 * 2**20  # and words, by their size and what Python adds to each
ENTRY_BYTES = 200
TEXTS = 200  # whose ids leave the Python worker together


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if it is printable, else the next free one from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def _settled(text: str) -> str:
    """The text with a private sign for characters that are not assigned yet:
    the split takes them as signs, whatever a newer ``regex`` knows of them."""
    if text.isascii():
        return text
    return "".join("\ue000" if unicodedata.category(c) == "Cn" else c for c in text)


class Encoder:
    """Exact merges in linear time, without running the merges.

    A sequence of tokens is what the merges give if and only if each two
    neighbours stay apart when their joined text is merged. So the encoder
    takes the longest token that fits behind the last one, and steps back
    where none does.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.letters = byte_letters()
        suffix = model["end_of_word_suffix"]
        spelt = {t: t.removesuffix(suffix) + WORD_END * t.endswith(suffix) for t in model["vocab"]}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        ids = model["vocab"]
        # Left and right edge of each token, from a single letter up to the
        # token itself, with the turn of the merge that made each step.
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.left = {i: [(i, -1)] for i in ids.values()}
        self.right = {i: [(i, -1)] for i in ids.values()}
        usable = {i for t, i in ids.items() if t not in self.special and len(spelt[t].removesuffix(WORD_END)) == 1}
        self.apart: dict[tuple[int, int], bool] = {}
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merges = {(ids[a], ids[b]): (turn, ids[a + b]) for turn, (a, b) in enumerate(pairs)}
        for (a, b), (turn, made) in self.merges.items():
            if a in usable and b in usable and self._first_across(a, b) == (a, b):
                usable.add(made)
                self.left[made] = [*self.left[a], (made, turn)]
                self.right[made] = [*self.right[b], (made, turn)]
        self.size = {}
        self.tokens = ahocorasick.Automaton()
        for text, i in ids.items():
            if i in usable:
                self.size[i] = len(spelt[text])
                self.tokens.add_word(spelt[text], i)
        self.tokens.make_automaton()
        # Known pieces and chunks with their ids as packed 32-bit numbers:
        # plain bytes are small and cost the garbage collector nothing.
        self.memo: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.held = 0
        self.limit = MEMO_BYTES

    def _first_across(self, a: int, b: int) -> tuple[int, int] | None:
        """The first merge that joins the end of ``a`` with the start of
        ``b``, if both are built from single letters side by side."""
        ends, starts = self.right[a], self.left[b]
        i = j = 0
        while True:
            pair = ends[i][0], starts[j][0]
            across = self.merges.get(pair, (math.inf,))[0]
            next_end = ends[i + 1][1] if i + 1 < len(ends) else math.inf
            next_start = starts[j + 1][1] if j + 1 < len(starts) else math.inf
            # Of equal merges, the one further left comes first.
            if across < next_end and across <= next_start and across < math.inf:
                return pair
            if next_end == next_start == math.inf:
                return None
            if next_end <= next_start:
                i += 1
            else:
                j += 1

    def _fit(self, a: int, b: int) -> bool:
        pair = a, b
        if pair not in self.apart:
            if len(self.apart) > MEMO:
                self.apart.clear()
            self.apart[pair] = self._first_across(a, b) is None
        return self.apart[pair]

    def piece(self, text: str) -> list[int]:
        """The tokens of one piece of a word."""
        if not (text.isascii() and text.isprintable()):  # those bytes spell themselves
            text = "".join(self.letters[b] for b in text.encode("utf-8", "surrogatepass"))
        text += WORD_END
        longest = [token for _, token in self.tokens.iter_long(text)]
        if sum(map(self.size.__getitem__, longest)) == len(text) and all(map(self._fit, longest, longest[1:])):
            return longest
        return self._backtrack(text)

    def _backtrack(self, text: str) -> list[int]:
        from_here: list[list[int]] = [[] for _ in range(len(text) + 1)]
        for end, token in self.tokens.iter(text):
            from_here[end + 1 - self.size[token]].append(token)  # shorter ones first
        open_ends, out, at = bytearray(b"\1") * (len(text) + 1), [], 0
        while at < len(text):
            choices = from_here[at]
            while choices:
                token = choices.pop()
                if open_ends[at + self.size[token]] and (not out or self._fit(out[-1], token)):
                    out.append(token)
                    at += self.size[token]
                    break
            else:
                open_ends[at] = 0
                at -= self.size[out.pop()]
        return out

    def chunk(self, text: str) -> bytes:
        """The tokens of a run of characters without white space."""
        ids, done = b"", 0
        for found in chain(self.special_pattern.finditer(text), [None]):
            plain = unicodedata.normalize("NFC", text[done : found.start() if found else None])
            plain = plain.replace("Σ", "σ").lower()  # no final sigma
            for piece in PIECE.finditer(_settled(plain)):
                word = plain[piece.start() : piece.end()]
                known = self.pieces.get(word)
                if known is None and not self.special_pattern.search(word):
                    known = self.memo.get(word)  # it also stood alone
                if known is None:
                    known = np.array(self.piece(word), np.int32).tobytes()
                    if word != text:  # else the chunk itself is remembered
                        self.pieces[word] = known
                        self.held += len(word) + len(known) + ENTRY_BYTES
                ids += known
            if found:
                ids += np.int32(self.special[found[0]]).tobytes()
                done = found.end()
        return ids

    def encode(self, text: str) -> np.ndarray:
        chunks = CHUNK.findall(text) if NOT_SPACES.search(text) else text.split()
        if self.held > self.limit:
            self.forget()
        memo = self.memo
        for chunk in set(chunks).difference(memo):
            memo[chunk] = self.chunk(chunk)
            self.held += len(chunk) + len(memo[chunk]) + ENTRY_BYTES
        return np.frombuffer(b"".join(map(memo.__getitem__, chunks)), np.int32)

    def forget(self) -> None:
        """Free the memory of all words and pairs met so far."""
        self.memo.clear()
        self.pieces.clear()
        self.apart.clear()
        self.held = 0


class OffsetTable:
    """The spellings of all ids in one string, and where each begins."""

    def __init__(self, spellings: Iterable[str]):
        parts = [s.encode() + b" " for s in spellings]
        self.text = np.frombuffer(b"".join(parts), np.uint8)
        self.size = np.array([len(p) for p in parts])
        self.start = np.cumsum(self.size) - self.size

    def spell(self, ids: np.ndarray) -> bytes:
        """The spellings of ``ids``, joined by one space, in UTF-8."""
        size = self.size[ids]
        shift = self.start[ids] - (np.cumsum(size) - size)
        return self.text[np.repeat(shift, size) + np.arange(size.sum())].tobytes()[:-1]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


@lru_cache(maxsize=2)
def _offset_table(definition: str) -> OffsetTable:
    parsed = json.loads(definition)
    spelling = {i: t for t, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
    return OffsetTable(spelling.get(i, "") for i in range(max(spelling) + 1))


class Vocabulary:
    """A vocabulary file, read once and sent to the executors (a few MB,
    whatever the corpus)."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.shared = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """The token ids of whole texts, as the ``tokenizers`` library gives
        them without added special tokens. Null counts as the empty text,
        which has no tokens. Special tokens spelt out in a text are encoded
        as such, as the library does.

        A Python worker holds the ids of a few texts at a time, and the words
        it has met only until its task ends: workers live on and share their
        executor's memory with whatever runs next."""
        shared = self.shared

        @F.arrow_udf("array<int>")
        def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(shared.value)
            encoder.limit = MEMO_BYTES // 2  # ids take room too
            try:
                for part in parts:
                    for at in range(0, len(part), TEXTS):
                        ids = [encoder.encode(text.as_py() or "") for text in part[at : at + TEXTS]]
                        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                        yield pa.ListArray.from_arrays(ends, np.concatenate(ids))
            finally:
                encoder.forget()

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The texts of token ids: their spellings joined by spaces, since
        these vocabularies name no decoder. Null gives the empty text."""
        shared = self.shared

        def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            table = _offset_table(shared.value)
            for part in parts:
                yield pd.Series([table.spell(i).decode() if i is not None and len(i) else "" for i in part], dtype=object)

        decode.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """``n_tokens`` and SHA-256 digests of what :meth:`encode` and then
        :meth:`decode` give: ``ids`` (decimal numbers joined by spaces) and
        ``decoded``. Ids and decoded texts never leave the Python worker, which
        holds those of one text at a time."""
        shared = self.shared

        @F.arrow_udf("n_tokens long, ids string, decoded string")
        def digest(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder, table = _encoder(shared.value), _offset_table(shared.value)
            numbers = OffsetTable(map(str, range(len(table.size))))
            encoder.limit = MEMO_BYTES
            try:
                for part in parts:
                    rows = []
                    for text in part:
                        ids = encoder.encode(text.as_py() or "")
                        spelt = [t.spell(ids) if len(ids) else b"" for t in (numbers, table)]
                        rows.append((len(ids), *(hashlib.sha256(t).hexdigest() for t in spelt)))
                    counts, *digests = zip(*rows) if rows else ((), (), ())
                    columns = pa.array(counts, pa.int64()), *(pa.array(d, pa.string()) for d in digests)
                    yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids", "decoded"])
            finally:
                encoder.forget()

        return digest(text)


def bpe_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again: the number of tokens and
    digests of both results, to compare encoders between systems.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return documents.select("doc_id", vocabulary.round_trip("text").alias("coded")).select(
        "doc_id", "coded.n_tokens", F.col("coded.ids").alias("ids_sha256"), F.col("coded.decoded").alias("decoded_sha256")
    )
