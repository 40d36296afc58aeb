"""Reject documents whose tokeniser fertility is an outlier for their language or script.

Prose in a given language has a stable number of characters per token, little byte fallback and stable token entropy.
Symbol-heavy text, keyword lists, mojibake and encoded data fail on at least one of the three. Every script has a
wide, fixed band for each metric. Within it, a narrower band is fitted for each language with enough documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.fertility import (
    METRICS_SCHEMA,
    TextProfiler,
    Vocabulary,
    default_vocabularies,
)
from tidebook.llm.frames import make_batch_udf, to_utf8_bytes, text_of, expand_struct
from tidebook.sources.folders import materialize

METRICS = ("chars_per_token", "byte_fallback_share", "token_entropy")

# Hard limits for prose in each script: (min characters per token, max characters per token, max byte fallback share).
SCRIPT_BANDS = {
    "Latin": (1.2, 8.0, 0.3),
    "Cyrillic": (1.1, 8.0, 0.3),
    "Greek": (0.7, 6.0, 0.4),
    "Arabic": (0.6, 6.0, 0.4),
    "Hebrew": (0.6, 6.0, 0.5),
    "Devanagari": (0.4, 5.0, 0.8),
    "Thai": (0.4, 5.0, 0.6),
    "Hangul": (0.5, 5.0, 0.6),
    "Han and kana": (0.4, 5.0, 0.8),
    "Other": (0.2, 8.0, 1.0),
}
MIN_ENTROPY = 2.5

# Minimum half-width of a language's band, no matter how similar its documents are.
_MIN_MARGINS = {
    "chars_per_token": 0.5,
    "byte_fallback_share": 0.05,
    "token_entropy": 0.4,
}
_QUARTILE_Z_SCORE = 0.6745
_GROUP_KEY = ["language", "script"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and settings for fitting per-language bands.

    A band extends `deviations` robust standard deviations from the median. Fitting one requires at least
    `least_documents` distinct documents.
    """

    least_words: int = 10
    most_repeated_percent: int = 20
    deviations: float = 5.0
    least_documents: int = 15


def measure(
    docs: DataFrame, vocabularies: Sequence[Vocabulary] | None = None
) -> DataFrame:
    """Add quality metrics computed over each full `text`.

    Adds `n_words` (split on ASCII whitespace), `word_chars`, `n_symbols` (any of `#*$%&|<>`), `n_dup_lines`
    (non-blank lines that duplicate an earlier one), `n_repeat_words` (words in a repeated five-word window),
    `script` (that of most letters), `n_tokens` and the `METRICS`. With no words, counts are 0 and the rest are null.
    """
    vocabularies = vocabularies or default_vocabularies()
    return expand_struct(
        docs,
        make_batch_udf(lambda: TextProfiler(vocabularies), METRICS_SCHEMA)(
            to_utf8_bytes()
        ),
    )


def fit_bands(
    doc_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit each metric's `centre` and `margin` per `language` and `script`, using all rows that pass the base rules.

    Duplicates count once. Metrics are rounded first, so that exact quartiles need only a small histogram.
    """
    valid_docs = doc_metrics.where(~_fails_base_rules(rules)).withColumn(
        "language", text_of("lang")
    )
    groups = (
        valid_docs.select(*_GROUP_KEY, "n_tokens", *METRICS)
        .distinct()
        .groupBy(*_GROUP_KEY)
    )
    quartiles = groups.agg(
        F.count("*").alias("documents"),
        F.exp(F.median(F.round(F.log("n_tokens"), 1))).alias("usual_tokens"),
        *[
            F.percentile(F.round(name, 2), [0.25, 0.5, 0.75]).alias(name)
            for name in METRICS
        ],
    )

    def build_band(name: str) -> Column:
        q1, median, q3 = (F.col(name)[index] for index in range(3))
        # Low-quality text falls on one side of the median, so estimate the spread of prose from the nearer quartile.
        robust_stddev = F.least(median - q1, q3 - median) / _QUARTILE_Z_SCORE
        margin = F.greatest(rules.deviations * robust_stddev, F.lit(_MIN_MARGINS[name]))
        return F.struct(median.alias("centre"), margin.alias("margin")).alias(
            f"{name}_band"
        )

    eligible_groups = quartiles.where(F.col("documents") >= rules.least_documents)
    return eligible_groups.select(
        *_GROUP_KEY, "documents", "usual_tokens", *map(build_band, METRICS)
    )


def evaluate_quality(
    doc_metrics: DataFrame,
    rules: QualityRules = QualityRules(),
    bands: DataFrame | None = None,
) -> DataFrame:
    """Add `base_failed`, `out_of_band` (metric names) and `kept` to the output of `measure`. Requires a `lang` column.

    Bands are fitted to the input unless provided. Shorter-than-usual texts have noisier metrics, so their bands are
    scaled by sqrt(`usual_tokens` / `n_tokens`). Byte fallback has only an upper bound, and entropy only a lower bound.

    Null is treated as a separate language. A text with no words fails the base rules, and one with no letters
    is outside every band. Bounds are inclusive. Duplicate rows are preserved and get identical results.
    """
    if bands is None:
        doc_metrics = materialize(doc_metrics)
        bands = materialize(fit_bands(doc_metrics, rules))
    metric_cols = ["n_words", "n_repeat_words", "script", "n_tokens", *METRICS]
    keyed_docs = doc_metrics.select(
        F.struct("*").alias("doc"), text_of("lang").alias("language"), *metric_cols
    )

    margin_scale = F.sqrt(
        F.greatest(F.try_divide("usual_tokens", "n_tokens"), F.lit(1.0))
    )
    lower_bounds, upper_bounds = (
        {
            name: F.col(f"{name}_band.centre")
            + sign * F.col(f"{name}_band.margin") * margin_scale
            for name in METRICS
        }
        for sign in (-1, 1)
    )
    script_limits = F.create_map(
        *[
            F.lit(item)
            for name, band in SCRIPT_BANDS.items()
            for item in (name, list(band))
        ]
    )
    min_chars, max_chars, max_fallback = (
        script_limits[F.col("script")][index] for index in range(3)
    )
    band_checks = {
        "chars_per_token": F.col("chars_per_token").between(
            F.greatest(min_chars, lower_bounds["chars_per_token"]),
            F.least(max_chars, upper_bounds["chars_per_token"]),
        ),
        "byte_fallback_share": F.col("byte_fallback_share")
        <= F.least(max_fallback, upper_bounds["byte_fallback_share"]),
        "token_entropy": F.col("token_entropy")
        >= F.greatest(F.lit(MIN_ENTROPY), lower_bounds["token_entropy"]),
    }
    out_of_band = F.array_compact(
        F.array(
            *[
                F.when(check, None).otherwise(name)
                for name, check in band_checks.items()
            ]
        )
    )
    base_failed = _fails_base_rules(rules)
    result = F.struct(
        base_failed.alias("base_failed"),
        out_of_band.alias("out_of_band"),
        (~base_failed & (F.size(out_of_band) == 0)).alias("kept"),
    )
    return expand_struct(
        keyed_docs.join(bands, _GROUP_KEY, "left"), result, keep="doc.*"
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeated_percent * F.col(
        "n_words"
    )
    return (F.col("n_words") < rules.least_words) | is_repetitive
