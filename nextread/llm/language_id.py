"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled windows. For inference, tasks split each full text into
windows, classify them in batches and average the predictions. No text is shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from nextread.llm.byte_network import PADDING, ByteNetwork
from nextread.llm.texts import map_texts, row_as_struct

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_WINDOWS_PER_DOCUMENT = 4
_SAMPLING_HASH_RANGE = 2**40
_LETTER_PATTERN = r"\p{L}"
_PAD = bytes([PADDING])
_IS_LETTER_BYTE = np.array(
    [bytes([value]).isalpha() or 0x80 <= value < PADDING for value in range(256)]
)


@dataclass(frozen=True)
class LanguageSettings:
    """Model hyperparameters. `max_windows` caps the training sample, with an equal quota per language."""

    max_windows: int = 24_000
    window_bytes: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 800
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and the trained network. `network` is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    settings: LanguageSettings

    def prediction(self, documents: DataFrame) -> Column:
        """Return a struct column with the result of `predict` on the `text` column."""
        return map_texts(
            documents,
            lambda: self.predict,
            "lang_pred string, score double, certainty double",
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language (`lang_pred`), its mean probability (`score`) and `certainty`.

        `certainty` is the mean of each window's top probability. Windows are weighted by their letter count.
        """
        class_ids, (scores, confidences) = np.full(
            len(texts), len(self.languages)
        ), np.zeros((2, len(texts)))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.network and has_letter.any():
            windows, offsets = self._windows(
                texts.filter(has_letter).cast(pa.binary()).tolist()
            )
            letter_counts = _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True)
            weighted = self.network.probabilities(windows) * letter_counts
            class_sums = np.add.reduceat(weighted, offsets)
            max_sums = np.add.reduceat(weighted.max(axis=1), offsets)
            class_ids[has_letter], total = class_sums.argmax(axis=1), class_sums.sum(
                axis=1
            )
            scores[has_letter], confidences[has_letter] = (
                class_sums.max(axis=1) / total,
                max_sums / total,
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.record_batch(
            {"lang_pred": labels, "score": scores, "certainty": confidences}
        ).to_struct_array()

    def _windows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sliding windows and the index of each text's first window.

        Windows overlap just enough for the widest filter to cover every byte n-gram.
        """
        length = self.settings.window_bytes
        overlap = max(self.settings.widths) - 1
        stride = length - overlap
        counts = np.array([len(text) // stride + 1 for text in texts])
        padded = b"".join(
            (b" " + text).ljust(count * stride, _PAD)
            for text, count in zip(texts, counts)
        )
        windows = sliding_window_view(
            np.frombuffer(padded + _PAD * overlap, np.uint8), length
        )[::stride].copy()
        windows[np.cumsum(counts) - 1, stride:] = PADDING
        return windows, np.cumsum(counts) - counts


def fit_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`.

    Sampling is based on text hashes, so ids, row order and partitioning don't affect the model.
    If no rows qualify, the model has no languages.
    """
    sample = _sample_windows(
        labelled.where(col("lang").isNotNull()).select("lang", "text"), settings
    )
    if not len(sample):
        return LanguageModel((), None, settings)
    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    padded = b"".join(
        window.ljust(settings.window_bytes, _PAD)
        for window in sample["window"].to_pylist()
    )
    windows = np.frombuffer(padded, np.uint8).reshape(len(sample), -1)
    widths = np.repeat(settings.widths, settings.filters_per_width)
    network = ByteNetwork.fit(windows, class_ids, widths, settings.steps, settings.seed)
    return LanguageModel(tuple(languages), network, settings)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its probability `score` for every row, breaking ties by language name.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has no languages.
    """
    scored = documents.select("doc_id", model.prediction(documents).alias("found"))
    return scored.select("doc_id", "found.lang_pred", "found.score")


def filter_by_language_confidence(
    documents: DataFrame, model: LanguageModel, min_confidence: float = 0.4
) -> DataFrame:
    """Keep the rows whose `certainty` is at least `min_confidence`, including mixed-language texts.

    Texts that are null or have no letters are always dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return documents.where(col("text").rlike(_LETTER_PATTERN))
    scored = documents.select(
        row_as_struct(), model.prediction(documents).alias("found")
    )
    is_identified = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.certainty") >= min_confidence
    )
    return scored.where(is_identified).select("row.*")


def _sample_windows(labelled: DataFrame, settings: LanguageSettings) -> pa.Table:
    """Sample up to `max_windows` distinct (`lang`, `window`) rows, evenly spaced within each sampled text."""
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it can't be a language label"
        )
    quota = settings.max_windows / _WINDOWS_PER_DOCUMENT / max(len(counts), 1)
    unit_hash = (
        pmod(xxhash64("text", lit(settings.seed)), lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
    )
    sampled_texts = (
        labelled.join(broadcast(labelled.sparkSession.createDataFrame(counts)), "lang")
        .where((unit_hash * col("count") < quota) & col("text").rlike(_LETTER_PATTERN))
        .select("lang", concat(lit(" "), "text").cast("binary").alias("bytes"))
    )
    step = greatest(
        ceil(F.length("bytes") / _WINDOWS_PER_DOCUMENT), lit(settings.window_bytes)
    ).cast("int")
    starts = sequence(lit(1), F.length("bytes"), step)
    windows = transform(
        starts, lambda start: substring("bytes", start, settings.window_bytes)
    )
    sample = sampled_texts.select("lang", explode(windows).alias("window")).distinct()
    return (
        sample.orderBy(xxhash64("window"), "lang").limit(settings.max_windows).toArrow()
    )
