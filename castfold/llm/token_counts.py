"""Count the tokens of each section of a document from one encoding of the whole document.

Encoding sections on their own gives other tokens at their borders. Here a document is encoded
once. The bytes of its tokens make up the text again, so their lengths give every token's span,
and a search in the sections' starts finds the section of each token.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies of this kind cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the pattern sees it, which is without the separators U+001C to U+001F.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(maxsize=2)
def _encoding(name: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    with open(SparkFiles.get(name), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    whole, space = (tiktoken.Encoding(name, pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (PATTERN, r"\s+"))
    return whole, space, lengths


def encode(encoding: tiktoken.Encoding, space: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of a text. Very long white space, on which the pattern's look-ahead gives up, goes to ``space``.

    The pattern makes one word of white space up to its last character, with which the next one begins.
    """
    tokens, at = [], 0
    for gap in LONG_SPACE.finditer(text):
        end = gap.end() if gap.end() == len(text) else gap.end() - 1
        for part, by in ((text[at : gap.start()], encoding), (text[gap.start() : end], space)):
            tokens.append(by.encode_to_numpy(part, disallowed_special=()))
        at = end
    return np.concatenate([*tokens, encoding.encode_to_numpy(text[at:], disallowed_special=())]).astype(np.int64)


def section_tokens(tokens: np.ndarray, lengths: np.ndarray, starts: np.ndarray, by: str) -> np.ndarray:
    """Tokens in each section; a token that crosses a border belongs where its first (``by="start"``)
    or last (``by="end"``) byte lies."""
    ends = np.cumsum(lengths[tokens])
    at = ends - 1 if by == "end" else ends - lengths[tokens]
    return np.bincount(np.searchsorted(starts, at, side="right") - 1, minlength=len(starts))


def count_section_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", by: str = "start") -> DataFrame:
    """One row for each row of ``docs``: ``n_tokens`` of the whole text and ``section_tokens``,
    an array with the tokens of each line.

    A section is a line with the break that ends it. ``vocabulary`` is the path of a rank file
    (one token in base64 and its rank a line) that every executor receives. The sections' tokens
    always add up to ``n_tokens``. A null text has no sections; an empty one has one without tokens.
    """
    if by not in ("start", "end"):
        raise ValueError("by must be 'start' or 'end'")
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, space, lengths = _encoding(name)
        for batch in batches:
            totals, sections = [], []
            for text in batch.column("text"):
                if (value := text.as_py()) is None:
                    totals.append(0)
                    sections.append([])
                    continue
                tokens = encode(encoding, space, value)
                breaks = np.flatnonzero(np.frombuffer(value.encode(), np.uint8) == 10) + 1
                totals.append(len(tokens))
                sections.append(section_tokens(tokens, lengths, np.append(0, breaks), by))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(totals, pa.int64()), pa.array(sections, pa.list_(pa.int64()))], ["id", "n_tokens", "section_tokens"]
            )

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return named.mapInArrow(
        count, f"id {named.schema['id'].dataType.simpleString()}, n_tokens bigint, section_tokens array<bigint>"
    ).withColumnRenamed("id", id_col)
