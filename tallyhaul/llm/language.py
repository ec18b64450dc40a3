"""Language identification by the character n-gram model with the lowest cross-entropy.

Spark counts the n-grams in a bounded sample of labelled texts, and one Kneser-Ney model per
language is estimated from the counts. A fifth of the sample is first held out and scored by models
trained on the rest, to calibrate each language's rejection threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    create_map,
    desc,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhaul.llm.corpus import select_id_and_text, sanitize_text
from tallyhaul.llm.kneser_ney import CharacterModel, iter_ngrams
from tallyhaul.llm.tasks import (
    Batches,
    BatchOutput,
    map_batches,
    split_batches,
    ship_library,
)
from tallyhaul.sources.scratch import materialized

UNDETERMINED = "und"

_CALIBRATION_MODULUS = 5
_MIN_CALIBRATION_TEXTS = 10

# Never reject a text within this many standard deviations, or bits per character, of the median.
_MIN_DEVIATIONS = 4.0
_MIN_MARGIN = 1.0

# Sampling rates are powers of two, with the exponent in steps of 1 / _SAMPLING_RATE_STEPS.
_SAMPLING_RATE_STEPS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for a language identifier.

    Attributes:
        order: number of characters per n-gram.
        texts_per_language: maximum distinct training texts per language. Texts are not truncated.
        max_ngrams: maximum total n-grams across all models. Each model keeps its most frequent.
        max_languages: maximum distinct labels. Training fails beyond this instead of dropping any.
        false_rejections: acceptable false rejection rate for texts in a known language.
    """

    order: int = 4
    texts_per_language: int = 10_000
    max_ngrams: int = 4_000_000
    max_languages: int = 1_000
    false_rejections: float = 0.001


class Calibration(NamedTuple):
    """Cross-entropy distribution of one language's texts. Shorter texts have higher variance."""

    usual: float = np.inf
    variance_of_texts: float = 0.0
    variance_of_characters: float = 0.0
    deviations: float = 0.0

    @classmethod
    def fit(
        cls, entropy: np.ndarray, length: np.ndarray, false_rejections: float
    ) -> Calibration:
        """Fit on held-out texts. With too few, return a calibration that rejects nothing."""
        if len(entropy) < _MIN_CALIBRATION_TEXTS:
            return cls()
        residuals = entropy - (median := np.median(entropy))
        features = np.column_stack([np.ones(len(length)), 1 / length])
        variances = np.linalg.lstsq(features, residuals**2)[0].clip(
            min=np.finfo(float).eps
        )
        deviations = np.quantile(
            residuals / np.sqrt(features @ variances),
            1 - false_rejections,
            method="higher",
        )
        return cls(median, *variances, max(deviations, _MIN_DEVIATIONS))

    def limit(self, length: np.ndarray) -> np.ndarray:
        """Return the maximum accepted cross-entropy for each text length."""
        stddev = np.sqrt(self.variance_of_texts + self.variance_of_characters / length)
        return self.usual + np.maximum(self.deviations * stddev, _MIN_MARGIN)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and calibrations, bounded in size by `TrainingConfig.max_ngrams`."""

    order: int
    models: Mapping[str, CharacterModel]
    calibration: Mapping[str, Calibration] = field(default_factory=dict)

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character as a (models, texts) matrix, and per-text character counts."""
        bits = np.zeros((len(self.models), len(texts)))
        length = np.zeros(len(texts), np.int64)
        for ngrams in iter_ngrams(texts, self.order):
            starts = np.flatnonzero(np.diff(ngrams.text, prepend=-1))
            text_indices = ngrams.text[starts]
            length[text_indices] += np.diff(starts, append=len(ngrams.text))
            for model_bits, model in zip(bits, self.models.values()):
                surprisals = model.surprisal(ngrams.distinct).take(ngrams.kind)
                model_bits[text_indices] += np.add.reduceat(surprisals, starts)
        return bits / length.clip(min=1), length

    def identify(self, texts: Sequence[str]) -> dict[str, np.ndarray]:
        """Return the prediction columns described in `identify_languages`."""
        entropies, length = self.cross_entropies(texts)
        predictions = {
            "lang_pred": np.full(len(texts), UNDETERMINED, object),
            "score": np.zeros(len(texts)),
            "rejected": length == 0,
        }
        for index, language in enumerate(self.models):
            is_best = (entropies.argmin(axis=0) == index) & (length > 0)
            odds = np.exp2(
                (entropies[index, is_best] - entropies[:, is_best]) * length[is_best]
            )
            threshold = self.calibration.get(language, Calibration()).limit(
                length[is_best]
            )
            predictions["lang_pred"][is_best] = language
            predictions["score"][is_best] = 1 / odds.sum(axis=0)
            predictions["rejected"][is_best] = entropies[index, is_best] > threshold
        return predictions


def train_identifier(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train on `text` and `lang`, dropping duplicates and rows with a null in either column.

    Sampling is based on text hashes, so it does not depend on row order or partitioning.
    """
    with materialized(
        labelled.sparkSession, _sample_training_texts(labelled, config)
    ) as sample:
        counts = _count_ngrams(sample, config)
        uncalibrated = LanguageIdentifier(
            config.order, _estimate_models(counts, "blind_count")
        )
        calibration = _calibrate(
            uncalibrated, sample.where("calibrates"), config.false_rejections
        )
    return LanguageIdentifier(
        config.order, _estimate_models(counts, "count"), calibration
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return each row's `doc_id` and the language predicted from its full text, without a shuffle.

    `lang_pred` is the language with the lowest cross-entropy, with ties broken by name, and
    `score` is its probability among the known languages. `rejected` is true if the cross-entropy
    exceeds that language's rejection threshold.

    Null texts and texts without letters are labelled "und" with score 0 and rejected. An identifier
    with no models labels all other texts "und" as well, but does not reject them.
    Null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(identifier)

    def identify_batches(batches: Batches) -> Iterator[BatchOutput]:
        for batch in split_batches(batches, "text"):
            yield {
                "doc_id": batch["doc_id"],
                **broadcast.value.identify(batch["text"].to_pylist()),
            }

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_batches(select_id_and_text(documents), identify_batches, schema)


def drop_rejected(documents: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, preserving all columns."""
    ship_library(documents.sparkSession)
    broadcast = documents.sparkSession.sparkContext.broadcast(identifier)

    @arrow_udf("boolean")
    def is_rejected(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        masks = [
            broadcast.value.identify(batch["text"].to_pylist())["rejected"]
            for batch in batches
        ]
        return pa.array(np.concatenate(masks))

    return documents.where(~is_rejected(sanitize_text("text")))


def _sample_training_texts(labelled: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample each language's distinct texts at the highest rate within `texts_per_language`."""
    texts = (
        labelled.select("lang", "text").dropna().withColumn("hash", xxhash64("text"))
    )
    hash_fraction = (shiftrightunsigned("hash", 11) + 1) / 2**53
    texts = texts.withColumn(
        "rarity", floor(-log2(hash_fraction) * _SAMPLING_RATE_STEPS)
    )
    cumulative_count = F.sum("texts").over(
        Window.partitionBy("lang").orderBy(desc("rarity"))
    )
    thresholds = (
        texts.groupBy("lang", "rarity")
        .agg(count_distinct("hash").alias("texts"))
        .withColumn("too_many", cumulative_count > config.texts_per_language)
        .groupBy("lang")
        .agg(F.max(when(col("too_many"), col("rarity") + 1).otherwise(0)))
        .take(config.max_languages + 1)
    )
    if len(thresholds) > config.max_languages:
        raise ValueError(
            f"the texts have more than {config.max_languages} different labels"
        )
    threshold_by_lang = create_map(*[lit(value) for row in thresholds for value in row])
    return (
        texts.where(
            col("rarity") >= threshold_by_lang.cast("map<string, long>")[col("lang")]
        )
        .select(
            "lang", sanitize_text("text"), (col("hash") % _CALIBRATION_MODULUS == 0)
        )
        .toDF("lang", "text", "calibrates")
        .distinct()
    )


def _count_ngrams(sample: DataFrame, config: TrainingConfig) -> pa.Table:
    """Count n-grams per language, with held-out texts (`count`) and without (`blind_count`)."""
    order = config.order

    def count_batch_ngrams(batches: Batches) -> Iterator[BatchOutput]:
        for batch in split_batches(batches, "text", limit=2**23):
            for (lang, is_holdout), texts in batch.to_pandas().groupby(
                ["lang", "calibrates"]
            ):
                for ngrams in iter_ngrams(texts["text"].tolist(), order):
                    counts = np.bincount(ngrams.kind)
                    offsets = np.arange(len(counts) + 1) * order
                    yield {
                        "lang": pa.repeat(lang, len(counts)),
                        "gram": pa.ListArray.from_arrays(
                            offsets, ngrams.distinct.ravel()
                        ),
                        "count": counts,
                        "blind_count": counts * (not is_holdout),
                    }

    partial_counts = map_batches(
        sample,
        count_batch_ngrams,
        "lang string, gram array<int>, count long, blind_count long",
    )
    totals = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"), F.sum("blind_count").alias("blind_count")
    )
    max_per_language = config.max_ngrams // max(
        1, sample.select("lang").distinct().count()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    return (
        totals.withColumn("place", rank)
        .where(col("place") <= max_per_language)
        .toArrow()
    )


def _estimate_models(counts: pa.Table, count_col: str) -> dict[str, CharacterModel]:
    observed = counts.filter(pc.field(count_col) > 0)
    models = {}
    for language in sorted(observed["lang"].unique().to_pylist()):
        rows = observed.filter(pc.field("lang") == language)
        ngrams = (
            pc.list_flatten(rows["gram"])
            .to_numpy()
            .astype(np.uint32)
            .reshape(len(rows), -1)
        )
        models[language] = CharacterModel.estimate(ngrams, rows[count_col].to_numpy())
    return models


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, false_rejections: float
) -> dict[str, Calibration]:
    """Calibrate each language on correctly classified held-out texts, to skip mislabelled ones."""
    if not identifier.models:
        return {}
    broadcast = holdout.sparkSession.sparkContext.broadcast(identifier)

    def score_batches(batches: Batches) -> Iterator[BatchOutput]:
        languages = np.array(list(broadcast.value.models), object)
        for batch in split_batches(batches, "text"):
            entropies, length = broadcast.value.cross_entropies(
                batch["text"].to_pylist()
            )
            yield {
                "lang": batch["lang"],
                "winner": languages[entropies.argmin(axis=0)],
                "entropy": entropies.min(axis=0),
                "length": length,
            }

    scored = map_batches(
        holdout,
        score_batches,
        "lang string, winner string, entropy double, length long",
    )
    # Safe to collect: the sample is bounded, with only a few values per text.
    correct = scored.where(
        (col("lang") == col("winner")) & (col("length") > 0)
    ).toArrow()
    return {
        language: Calibration.fit(
            rows["entropy"].values, rows["length"].values, false_rejections
        )
        for language, rows in correct.to_pandas().groupby("lang")
    }
