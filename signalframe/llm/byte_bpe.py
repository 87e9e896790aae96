"""Byte-level BPE using tiktoken and a local rank file: encode text to token ids and decode ids to raw bytes.

Long texts are first segmented at boundaries where the split pattern would split anyway. This bounds the memory used
by each tokenizer call without changing the token ids.
"""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, make_valid_utf8, sha2

from signalframe.llm.columns import pack_columns, text_or_empty, unpack_columns
from signalframe.session import configure_session

# The split pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# A `SPLIT_PATTERN` match never crosses from non-whitespace to whitespace, or from a letter or digit to punctuation.
_SAFE_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,.;:!?/，。、])"
)

# The tokenizer's regex engine uses stack space for each character in a whitespace run, so long runs are split out
# first. The four ASCII separators are excluded because Python treats them as whitespace and `SPLIT_PATTERN` does not.
_LONG_WHITESPACE_LENGTH = 4096
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{{_LONG_WHITESPACE_LENGTH},}})(?={_WHITESPACE_PATTERN}|\Z)"
)


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Read a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(rank_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def split_text(text: str, size: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every `size` characters."""
    start = 0
    while len(text) - start > size and (
        boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + size)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode(
    text: str,
    size: int,
    split_encoding: tiktoken.Encoding,
    unsplit_encoding: tiktoken.Encoding,
) -> np.ndarray:
    ids = []
    for segment in split_text(text, size):
        # Only a segment that extends far past `size` without a boundary can contain an overlong whitespace run.
        parts = (
            _LONG_WHITESPACE_PATTERN.split(segment)
            if len(segment) > size + _LONG_WHITESPACE_LENGTH
            else [segment]
        )
        for index, part in enumerate(parts):
            ids.append(
                (unsplit_encoding if index % 2 else split_encoding).encode_to_numpy(
                    part, disallowed_special=()
                )
            )
    return np.concatenate(ids).view(np.int32)


class ByteBpe:
    """Column functions that encode and decode with one vocabulary, which is read on the driver and broadcast.

    `rank_file` defaults to the 50k vocabulary in the `TOKENIZER_DIR` directory. There are no special tokens, so
    special-token strings are encoded as ordinary text. Each value is processed independently, so duplicate rows,
    other columns and empty tables need no special handling.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | Path | None = None,
        segment_chars: int = 1 << 15,
    ):
        if segment_chars < 1:
            raise ValueError("a segment needs at least one character")
        ranks = read_ranks(
            rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        encodings = [
            tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"(?s).+")
        ]
        self._encodings = spark.sparkContext.broadcast(encodings)
        self._segment_chars = segment_chars

    def encode(self, text: Column) -> Column:
        """Encode the full text to an `array<int>` of token ids. Null or empty text yields an empty array."""
        encodings = self._encodings
        segment_chars = self._segment_chars

        def encode_texts(texts: pa.Array) -> pa.Array:
            ids = [
                _encode(text or "", segment_chars, *encodings.value)
                for text in texts.to_pylist()
            ]
            return pa.array(ids, pa.list_(pa.int32()))

        # Marked non-deterministic only to stop the optimizer from re-evaluating the UDF for each use of the ids.
        return arrow_udf(encode_texts, "array<int>").asNondeterministic()(
            make_valid_utf8(text)
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to raw bytes, which may end mid-character. Null yields empty bytes.

        An out-of-vocabulary id fails the job.
        """
        encodings = self._encodings

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            decode = encodings.value[0].decode_bytes
            flat_ids = id_lists.values.to_numpy()
            offsets = id_lists.offsets.to_pylist()
            return pa.array(
                [
                    decode(flat_ids[start:end].tolist())
                    for start, end in zip(offsets, offsets[1:])
                ],
                pa.binary(),
            )

        return arrow_udf(decode_ids, "binary")(ids)


def tokenize_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and SHA-256 digests of the decimal ids and of the decoded bytes to each row.

    Null or empty text yields no ids, and long text is not truncated. Rows are encoded independently, including
    duplicates. The four result columns replace input columns of the same name, and empty input produces empty output.
    """
    ids = col("ids")
    return unpack_columns(
        pack_columns(docs, ids=tokenizer.encode(text_or_empty("text"))),
        token_ids=ids,
        n_tokens=F.size(ids).cast("long"),
        ids_sha256=sha2(array_join(ids.cast("array<string>"), " "), 256),
        decoded_sha256=sha2(tokenizer.decode(ids), 256),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the digests of its ids and decoded bytes."""
    configure_session(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return tokenize_documents(docs, ByteBpe(spark)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )
