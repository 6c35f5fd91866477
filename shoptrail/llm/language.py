"""Language identification with a byte-level CNN trained on labelled documents."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from shoptrail.llm.byte_cnn import ByteCnn, extract_windows
from shoptrail.llm.ragged import from_binary, owners, concat_ranges
from shoptrail.llm.words import with_text_metrics

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# Sanity limit: more labels than this suggests a mistake, such as using the wrong column.
MAX_LANGUAGES = 1_000
# Inference batches are small so that the activations stay in the CPU cache.
WINDOWS_PER_BATCH = 48


@dataclass(frozen=True)
class LanguageSettings:
    """Network architecture, training hyperparameters and training sample limits.

    The sample contains one excerpt of ``excerpt_chars`` from each of at most ``max_examples`` documents,
    with an equal quota per language. Inference always uses the full text.
    """

    max_examples: int = 16_000
    excerpt_chars: int = 512
    window_bytes: int = 96
    widths: tuple[int, ...] = (2, 3, 5)
    channels: int = 16
    steps: int = 600
    batch_size: int = 64
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each output class."""

    languages: list[str]
    network: ByteCnn
    window_bytes: int

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its probability, a length-weighted mean over all windows."""
        data, offsets = from_binary(texts)
        sizes = np.diff(offsets)
        is_scorable = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        window_counts = -(-sizes // self.window_bytes) * is_scorable
        text_ids = owners(window_counts)
        starts = offsets[text_ids] + self.window_bytes * concat_ranges(0, window_counts)
        lengths = np.minimum(offsets[text_ids + 1] - starts, self.window_bytes)
        # Column 0 (undetermined) stays zero, so argmax selects it only for texts with no scored windows.
        prob_sums = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            probs = self.network.predict(
                extract_windows(data, starts[batch], lengths[batch], self.window_bytes)
            )
            np.add.at(prob_sums[:, 1:], text_ids[batch], probs * lengths[batch, None])
        scores = np.minimum(prob_sums.max(axis=1) / np.maximum(sizes, 1), 1)
        return (
            pa.array([UNDETERMINED, *self.languages]).take(prob_sums.argmax(axis=1)),
            scores,
        )


def train_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, ignoring rows with no label or no letters."""
    examples = _sample_excerpts(labelled, settings)
    languages, labels = np.unique([row.lang for row in examples], return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    network = ByteCnn.untrained(settings.widths, settings.channels, len(languages), rng)
    if len(languages) > 1:
        excerpts = pa.array([row.excerpt for row in examples])
        network.fit(
            _generate_training_batches(excerpts, labels, settings, rng),
            settings.steps,
            settings.rate,
        )
    return LanguageModel(languages.tolist(), network, settings.window_bytes)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1), using only the text and without a shuffle.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model had no
    training examples. Ties between languages are broken alphabetically.
    """
    return with_text_metrics(
        documents, model.identify, "lang_pred string, score double"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents scoring at least ``min_score`` in one of ``languages`` (default: any), preserving the schema.

    If the model had no training examples and ``languages`` is unset, only texts without letters are dropped.
    """
    if not model.languages and languages is None:
        return documents.filter(col("text").rlike(LETTER_PATTERN))
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = identify_languages(
        documents.select(struct("*").alias("document"), "text"), model
    )
    return predictions.filter(is_target_language & (col("score") >= min_score)).select(
        "document.*"
    )


def _sample_excerpts(labelled: DataFrame, settings: LanguageSettings) -> list:
    """Sample distinct (lang, excerpt) rows by text hash, so row order is irrelevant and duplicates appear once."""
    labelled = labelled.select(col("lang").cast("string"), "text").dropna(subset="lang")
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return []
    fractions = create_map(
        *(
            lit(x)
            for lang, n in counts
            for x in (lang, settings.max_examples / len(counts) / n)
        )
    )
    digest = xxhash64("text")
    sample_key = shiftrightunsigned(digest, 11) / 2.0**53 / fractions[col("lang")]
    start = 1 + pmod(
        digest, greatest(length("text") - settings.excerpt_chars + 1, lit(1))
    ).cast("int")
    sampled = labelled.withColumn("turn", sample_key).filter(
        (col("turn") < 1) & col("text").rlike(LETTER_PATTERN)
    )
    excerpts = sampled.select(
        "turn",
        "lang",
        substring("text", start, settings.excerpt_chars).alias("excerpt"),
    )
    return excerpts.distinct().orderBy("turn", "lang").take(settings.max_examples)


def _generate_training_batches(
    excerpts: pa.Array,
    labels: np.ndarray,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows indefinitely. Half are truncated to mimic the ends of texts."""
    data, offsets = from_binary(excerpts)
    indices_by_label = np.argsort(labels, kind="stable")
    counts = np.bincount(labels)
    while True:
        batch_labels = rng.integers(len(counts), size=settings.batch_size)
        example_ids = indices_by_label[
            np.cumsum(counts)[batch_labels] - 1 - rng.integers(counts[batch_labels])
        ]
        sizes = offsets[example_ids + 1] - offsets[example_ids]
        lengths = rng.integers(1, 2 * settings.window_bytes, settings.batch_size)
        lengths = np.minimum(lengths, np.minimum(sizes, settings.window_bytes))
        starts = offsets[example_ids] + rng.integers(sizes - lengths + 1)
        yield extract_windows(
            data, starts, lengths, settings.window_bytes
        ), batch_labels
