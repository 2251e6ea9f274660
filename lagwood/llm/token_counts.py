"""Count tokens by batch encoding inside Arrow UDFs that return only the counts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwood.llm.arrays import batch_by_size

TokenCounter = Callable[[list[str]], list[int]]

# Tokenizers treat the start of a text specially, so continuation chunks are encoded with this
# prefix, and its token count is then subtracted.
_DUMMY_PREFIX = "a"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    piece_chars: int = 2048,
    batch_bytes: int = 1 << 18,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without added special tokens.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a Tokenizers ``.json``. It is read on the
    driver and broadcast, so executors need no local copy. Texts are split at safe token boundaries
    into chunks of about ``piece_chars`` and encoded in batches of ``batch_bytes``, so memory use
    does not scale with the longest text or the row count. No shuffle is required.

    Null and empty texts have 0 tokens. A span with no safe boundary is encoded as a single chunk.
    Rows are counted independently, including duplicates. Empty input produces empty output.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _LOADERS:
        raise ValueError(f"Expected a .model or .json tokenizer, not {path.name}.")
    load_tokenizer = _LOADERS[path.suffix]
    vocabulary = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf("bigint")
    def count_tokens_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_token_counts, boundary = load_tokenizer(vocabulary.value)
        (n_prefix_tokens,) = get_token_counts([_DUMMY_PREFIX])
        for texts in text_batches:
            chunks = (
                (row, chunk)
                for row, text in enumerate(texts)
                for chunk in _pieces(text.as_py() or "", boundary, piece_chars)
            )
            # A text's first chunk has no prefix, so compensate for the subtraction below.
            totals = np.full(len(texts), n_prefix_tokens, np.int64)
            for batch in batch_by_size(
                chunks, lambda item: len(item[1].encode()), batch_bytes
            ):
                rows, strings = map(list, zip(*batch))
                np.add.at(
                    totals, rows, np.array(get_token_counts(strings)) - n_prefix_tokens
                )
            yield pa.array(totals)

    return docs.withColumn("n_tokens", count_tokens_udf("text"))


def _pieces(text: str, boundary: re.Pattern | None, chunk_size: int) -> Iterator[str]:
    start, prefix = 0, ""
    while boundary and (match := boundary.search(text, start + chunk_size)):
        yield prefix + text[start : match.start()]
        start, prefix = match.start(), _DUMMY_PREFIX
    yield prefix + text[start:]


def _load_sentencepiece(vocabulary: bytes) -> tuple[TokenCounter, re.Pattern | None]:
    """Load a SentencePiece model. Splitting before whitespace is safe unless a token spans it."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=vocabulary)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    spans_boundary = any(map(re.compile(r"[^\s▁][▁\n]").search, pieces))

    def get_token_counts(texts: list[str]) -> list[int]:
        return [len(ids) for ids in model.encode(texts, num_threads=1)]

    return get_token_counts, None if spans_boundary else re.compile(r"(?<=[^\s▁])[ \n]")


def _load_tokenizers(vocabulary: bytes) -> tuple[TokenCounter, re.Pattern | None]:
    """Load a Tokenizers model. Splitting after a word is safe if the pre-tokenizer splits there."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(vocabulary)
    model.no_truncation()
    model.no_padding()
    pre_tokenizer = model.pre_tokenizer
    ends = (
        {end for _, (_, end) in pre_tokenizer.pre_tokenize_str("a b\nc")}
        if pre_tokenizer
        else set()
    )

    def get_token_counts(texts: list[str]) -> list[int]:
        return [
            len(ids) for ids in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return get_token_counts, re.compile(r"(?<=[^\W_])[ \n]") if {1, 3} <= ends else None


_LOADERS = {".model": _load_sentencepiece, ".json": _load_tokenizers}
