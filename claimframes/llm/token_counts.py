"""Token counts of the sections of documents, from one encoding of each whole document."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimframes.llm.bpe_stream import Merges
from claimframes.llm.pretokens import WordEncoder
from claimframes.llm.shared import portions
from claimframes.session import ship_package

SECTION_BREAK = r"\n+"  # paragraphs

FIELDS = ["section", "begin", "end", "n_tokens"]


@lru_cache(1)
def _sizes(tokenizer_json: str) -> tuple[WordEncoder, np.ndarray]:
    """The encoder, and the characters that begin within each token's bytes."""
    merges = Merges(tokenizer_json)
    chars = np.zeros(max(merges.spelled) + 1, np.int64)
    for i, spelled in merges.spelled.items():
        chars[i] = sum(b & 0xC0 != 0x80 for b in spelled)
    return WordEncoder(merges.encode_words, tuple(merges.specials)), chars


def count_section_tokens(documents: DataFrame, tokenizer_file: str, section_break: str = SECTION_BREAK) -> DataFrame:
    """One row for each section of each document: doc_id, section (from 0), begin, end (characters), n_tokens.

    The whole text is encoded once. A token's characters are those that begin within its bytes,
    and it counts for the section that holds the first of them; a token in which no character
    begins counts with the character it continues. A token that crosses a boundary therefore
    counts once, for the earlier section, and the counts of a document add up to its own tokens.
    A section ends where the next begins, its break included. A null or empty text is one
    section without tokens. Rows with equal doc_id are counted apart; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    parts = re.compile(section_break)

    @F.arrow_udf("array<struct<section:int,begin:int,end:int,n_tokens:int>>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, chars = _sizes(vocabulary.value)
        for column in portions(batches):
            texts = [t or "" for t in column.to_pylist()]
            ids, sizes = encoder.ids(texts)
            rows = []
            for text, own in zip(texts, np.split(chars[ids], np.cumsum(sizes)[:-1])):
                begins = np.array([0, *(m.end() for m in parts.finditer(text) if 0 < m.end() < len(text))])
                ends = np.cumsum(own)
                first = np.where(own > 0, ends - own, ends - 1)
                counts = np.bincount(np.searchsorted(begins, first, "right") - 1, minlength=len(begins))
                rows.append((np.arange(len(begins)), begins, np.append(begins[1:], len(text)), counts))
            fields = [pa.array(np.concatenate(x), pa.int32()) for x in zip(*rows)] or [pa.array([], pa.int32())] * 4
            yield pa.ListArray.from_arrays(np.cumsum([0, *(len(x[0]) for x in rows)]).astype(np.int32), pa.StructArray.from_arrays(fields, FIELDS))

    return documents.select("doc_id", F.inline(counted("text")))
