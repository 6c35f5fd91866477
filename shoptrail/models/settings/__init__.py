"""Training settings. Defaults come from the JSON files in this package and can be overridden by a user file."""

import json
from dataclasses import dataclass
from importlib import resources
from typing import ClassVar, Self

from pyspark.sql import SparkSession

from shoptrail.sources import files


class Settings:
    """Base class for settings loaded from JSON files."""

    defaults_file: ClassVar[str]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load the defaults and apply any overrides from the JSON file at ``path``."""
        defaults = json.loads(
            (resources.files(__package__) / cls.defaults_file).read_text()
        )
        overrides = files.read_json(spark, path) if path else {}
        if unknown_keys := sorted(overrides.keys() - defaults.keys()):
            raise ValueError(f"Unknown settings in {path}: {', '.join(unknown_keys)}")
        return cls(**defaults | overrides)


@dataclass(frozen=True)
class IntentSettings(Settings):
    """Settings for the purchase intent classifier. ``l2`` is the L2 regularization strength."""

    defaults_file = "intent.json"

    epochs: int
    patience: int
    stop_at_convergence: bool
    test_share: float
    seed: int
    l2: float


@dataclass(frozen=True)
class EmbeddingSettings(Settings):
    """Settings for product embeddings. ``smoothing`` is the exponent applied to context product frequencies."""

    defaults_file = "embedding.json"

    min_count: int
    vector_size: int
    window_size: int
    passes: int
    smoothing: float
    regularization: float
    seed: int


@dataclass(frozen=True)
class MaskedSettings(Settings):
    """Settings for the factorized masked-product model. Each session is masked ``copies * epochs`` times.

    ``unknown_share`` is the fraction of unmasked products replaced with the unknown token, so that it is trained too.
    """

    defaults_file = "masked.json"

    vector_size: int
    masking_probability: float
    unknown_share: float
    epochs: int
    copies: int
    regularization: float
    seed: int
