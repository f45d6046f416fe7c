"""Count tokens by section of a document."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and each token's length in bytes."""
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def attribute(sizes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens of each section. ``sizes`` are the tokens' lengths in text
    order, ``bounds`` the start of each section and the end of the last.

    A token that crosses a boundary counts for the section that holds most of
    its bytes; of equal shares the first one counts.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    first = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(bounds, ends, side="left") - 1
    for i in np.flatnonzero(first < last):
        cuts = bounds[first[i] : last[i] + 2].clip(starts[i], ends[i])
        first[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(first, minlength=len(bounds) - 1)


def count_tokens(documents: DataFrame, ranks_path: str, separator: str = "\n") -> DataFrame:
    """One row for each section of each row of ``documents`` (``doc_id``,
    ``text``; other columns are ignored): ``doc_id``, ``section`` (from 0),
    ``n_chars`` and ``n_tokens``. A section ends with a ``separator``, which
    belongs to it, or with the text.

    The whole text is encoded once, so the counts of a document add up to its
    length in tokens; sections encoded on their own would not. See
    :func:`attribute` for tokens that cross a boundary. A null or empty text
    is one empty section. Repeated rows are counted repeatedly.
    """
    with open(ranks_path, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    cut = separator.encode()

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, sizes = _encoding(shared.value)
        for part in parts:
            for low in range(0, len(part), 500):
                rows = []
                for doc, text in part.iloc[low : low + 500].itertuples(index=False, name=None):
                    pieces = (text or "").encode("utf-8", "replace").split(cut)
                    lengths = np.array([len(p) + len(cut) for p in pieces])
                    lengths[-1] -= len(cut)
                    if len(pieces) > 1 and not lengths[-1]:
                        pieces, lengths = pieces[:-1], lengths[:-1]
                    bounds = np.concatenate([[0], np.cumsum(lengths)])
                    tokens = sizes[encoding.encode_to_numpy(text or "", disallowed_special=())]
                    chars = [len(p.decode()) for p in pieces]
                    rows.append(pd.DataFrame({
                        "doc_id": doc, "section": np.arange(len(pieces)),
                        "n_chars": np.array(chars) + (lengths > [len(p) for p in pieces]) * len(separator),
                        "n_tokens": attribute(tokens, bounds),
                    }))
                yield pd.concat(rows)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        count, "doc_id long, section long, n_chars long, n_tokens long"
    )


def line_token_counts(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every line of every document, to see what boilerplate or
    long lines cost. ``ranks_path`` defaults to ``byte_bpe_multi_50k.tiktoken``
    in ``$TOKENIZER_DIR``."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), ranks_path)
