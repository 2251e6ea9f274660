"""Language identification with a byte convolutional network, applied to fixed-length windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwood.llm.arrays import counts_to_offsets, expand_run_lengths, iter_text_batches
from lagwood.llm.byte_network import PAD, ByteNetwork
from lagwood.llm.frames import (
    stage_lookup_table,
    pack_row,
    uniform,
    unpack_row,
    with_struct_fields,
)
from lagwood.workspace import scratch_scope

UNDETERMINED = "und"
WINDOW_BYTES = 64
_WINDOWS_PER_ROW = 8
# Count ASCII letters and all non-ASCII bytes as letters, to cover other scripts.
_IS_LETTER_BYTE = np.array(
    [chr(b).isalpha() or b >= 0x80 for b in range(PAD)] + [False]
)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier. ``network`` is None if there are no labels."""

    languages: tuple[str, ...]
    network: ByteNetwork | None


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    max_rows: int = 8000,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    embedding_size: int = 8,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample of at most ``max_rows`` rows.

    The sample is balanced across languages and does not depend on partitioning or row order. Eight
    evenly spaced windows are collected from each text. Rows with no label or no letters are
    ignored; if no rows remain, the model has no languages.
    """
    with scratch_scope(labelled_docs.sparkSession):
        sample = _stratified_sample(labelled_docs, max_rows, seed).toArrow()
    excerpts = pc.list_flatten(sample["excerpts"]).combine_chunks()
    has_letter = _has_letter(excerpts)
    excerpt_languages = np.repeat(sample["lang"].to_numpy(), _WINDOWS_PER_ROW)[
        has_letter
    ]
    if not len(excerpt_languages):
        return LanguageModel((), None)
    languages, labels = np.unique(excerpt_languages, return_inverse=True)
    texts = [
        text[:WINDOW_BYTES] for text in _to_lowercase_bytes(excerpts.filter(has_letter))
    ]
    network = ByteNetwork(
        len(languages), widths, filters_per_width, embedding_size, seed
    )
    network.train(_split_into_windows(texts, WINDOW_BYTES)[0], labels, steps, seed)
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using only the text and without a shuffle.

    Overlapping windows cover the full text, and their probabilities are averaged, weighted by
    letter byte count. Ties are broken alphabetically by language. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages.
    Rows are classified independently, and empty input produces empty output.
    """
    return with_struct_fields(docs, _make_predict_udf(model)("text"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any) with at least ``min_score``.

    The default threshold keeps a text that quotes up to two other languages at any length.
    A model with no languages cannot classify, so only texts without letters are dropped.
    """
    if model.network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions = pack_row(docs, found=_make_predict_udf(model)("text"))
    is_target_language = F.col("found.lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return unpack_row(
        predictions.where(is_target_language & (F.col("found.score") >= min_score))
    )


def _stratified_sample(labelled_docs: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Rank rows within each language by text hash and take the lowest ranks overall."""
    docs = labelled_docs.select(F.col("lang").cast("string"), "text").where(
        F.col("lang").isNotNull()
    )
    rank = uniform(F.lit(seed), F.col("text")) * F.col("count")
    stride = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0)) / (
        _WINDOWS_PER_ROW - 1
    )
    excerpts = [
        F.substring("text", 1 + (stride * window_idx).cast("int"), WINDOW_BYTES)
        for window_idx in range(_WINDOWS_PER_ROW)
    ]
    return (
        docs.join(stage_lookup_table(docs.groupBy("lang").count()), "lang")
        .where((rank < max_rows) & F.col("text").rlike(r"\p{L}"))
        .select(rank.alias("rank"), "lang", F.array(*excerpts).alias("excerpts"))
        .distinct()
        .orderBy("rank", "lang")
        .limit(max_rows)
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    matches = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
    return matches.to_numpy(zero_copy_only=False)


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.binary()).tolist()


def _split_into_windows(
    texts: list[bytes], stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows and return them with their source text indices."""
    lengths = np.array([len(text) for text in texts])
    row_idx, window_idx = expand_run_lengths(-(-lengths // stride))
    buffer = np.frombuffer(b"".join([*texts, bytes(WINDOW_BYTES)]), np.uint8)
    windows = sliding_window_view(buffer, WINDOW_BYTES)[
        counts_to_offsets(lengths)[row_idx] + window_idx * stride
    ]
    in_bounds = (
        np.arange(WINDOW_BYTES) < (lengths[row_idx] - window_idx * stride)[:, None]
    )
    return np.where(in_bounds, windows, np.int16(PAD)), row_idx


def _make_predict_udf(model: LanguageModel):
    network = model.network
    labels = pa.array([*model.languages, UNDETERMINED])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        class_scores = np.zeros((len(texts), len(labels)))
        for row_slice, batch in iter_text_batches(texts) if network else ():
            lowercased = _to_lowercase_bytes(pa.array(batch, pa.string()))
            windows, row_idx = _split_into_windows(
                lowercased, WINDOW_BYTES - network.width + 1
            )
            weights = _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True)
            np.add.at(
                class_scores[row_slice, :-1],
                row_idx,
                weights * network.probabilities(windows),
            )
        totals = class_scores.sum(axis=1)
        has_prediction = _has_letter(texts) & (totals > 0)
        label_idx = np.where(
            has_prediction, class_scores.argmax(axis=1), len(labels) - 1
        )
        score = np.divide(
            class_scores.max(axis=1),
            totals,
            out=np.zeros(len(texts)),
            where=has_prediction,
        )
        return pa.StructArray.from_arrays(
            [labels.take(label_idx), score], ["lang_pred", "score"]
        )

    return predict
