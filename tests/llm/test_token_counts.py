"""Tests for token counts against each tokenizer's encoding of the full text."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lagwood.llm.arrays import batch_by_size
from lagwood.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    get_physical_plan,
    random_text,
    table,
    with_clashing_columns,
)


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def whole_text_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("piece_chars", [1, 2048])
@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunking_and_batching_preserve_token_counts(spark, name, piece_chars):
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "▁",
        "the",
        "Ing",
        "'s",
        ";",
        ".",
        "42",
        "é",
        "e\u0301",
        "漢字",
        "😀",
        "\u00a0",
        "<s>",
        "</s>",
        "<unk>",
        "<|endoftext|>",
        "_",
        "Σ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(0, 5_000), " " * 5_000]
    docs = with_clashing_columns(
        table(spark, [(None, text) for text in texts])
    ).coalesce(1)
    counts_df = count_tokens(
        docs, tokenizer_file(name), piece_chars=piece_chars, batch_bytes=3000
    )
    rows = counts_df.collect()
    encode = whole_text_encoder(tokenizer_file(name))
    assert [row.n_tokens for row in rows] == [len(encode(text or "")) for text in texts]
    assert keeps_clashing_columns(rows[0]) and "Exchange" not in get_physical_plan(
        counts_df
    )


def test_batches_are_balanced_by_size():
    assert list(batch_by_size([3, 4, 3, 20, 1, 9, 1], int, 10)) == [
        [3, 4, 3],
        [20],
        [1, 9],
        [1],
    ]


def test_empty_input_returns_no_rows_and_unsupported_tokenizer_raises(spark):
    assert (
        count_tokens(
            documents(spark, []), tokenizer_file("piece_bpe_32k.model")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="tokenizer"):
        count_tokens(documents(spark, []), "vocabulary.txt")
