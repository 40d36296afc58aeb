"""A battery of randomness tests for strings, implemented as column expressions.

A string is interpreted in the smallest common encoding that covers all its characters. Three tests (Knuth, TAOCP
3.3.2) then check whether its symbols could be independent and uniform. Passing is weak evidence for a short string,
so the result is the p-value of the opposite hypothesis: the probability that ordinary text of that length is as uniform.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.llm.frames import bind_once


@dataclass(frozen=True)
class Encoding:
    """An encoding's alphabet variants and the minimum index of coincidence of ordinary text in that alphabet."""

    name: str
    spellings: tuple[str, ...]
    ordinary_coincidence: float


_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Ordered by increasing alphabet size. Non-random hex is as repetitive as decimal numbers, the others as words.
ENCODINGS = (
    Encoding("hex", (digits + "abcdef", digits + "ABCDEF"), 0.1),
    Encoding("base32", (ascii_uppercase + "234567",), 0.06),
    Encoding("base36", (digits + ascii_lowercase, digits + ascii_uppercase), 0.055),
    Encoding("base62", (_BASE62,), 0.05),
    Encoding("base64", (_BASE62 + "+/", _BASE62 + "-_"), 0.05),
)

# Plain numbers and words, with or without separators, are not treated as encoded data.
_PLAIN_TOKEN_PATTERN = r"^(?:[0-9+/_-]*+|[A-Z]?[a-z+/_-]*+|[A-Z+/_-]*+)$"

# Approximation of the normal distribution's tail: Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def run_randomness_tests(token: Column, significance_level: float) -> Column:
    """Test a token of letters, digits and `+/_-`. Return null for plain words, numbers and unknown encodings.

    Returns its `encoding`, the p-values `chi_squared`, `runs` and `serial` for the hypothesis that it is random, and
    `ordinary` for the hypothesis that it is not. The latter is 1 if the three jointly reject at `significance_level`.
    """

    def run_tests(encoding: Column) -> Column:
        symbols = F.transform(
            F.split(token, ""),
            lambda char: (F.instr(encoding.letters, char) - 1) % encoding.k,
        )
        results = bind_once(
            bind_once(symbols, lambda values: _compute_statistics(values, encoding.k)),
            lambda stats: _compute_p_values(stats, encoding),
        )
        return F.when(
            encoding.isNotNull(),
            bind_once(
                results,
                lambda p_values: _combine_p_values(p_values, significance_level),
            ),
        )

    return bind_once(_infer_encoding(token), run_tests)


def _infer_encoding(token: Column) -> Column:
    inferred = F.when(token.rlike(_PLAIN_TOKEN_PATTERN), None)
    for encoding in ENCODINGS:
        for alphabet in encoding.spellings:
            encoding_info = F.struct(
                F.lit(encoding.name).alias("label"),
                F.lit(alphabet).alias("letters"),
                F.lit(len(alphabet)).alias("k"),
                F.lit(encoding.ordinary_coincidence).alias("coincidence"),
            )
            inferred = inferred.when(
                F.btrim(token, F.lit(alphabet)) == "", encoding_info
            )
    return inferred


def _compute_statistics(symbols: Column, k: Column) -> Column:
    """Compute the length, equal-symbol pair count, transitions between alphabet halves, and sum of lag-1 products."""
    n, midpoint = F.size(symbols), (k - 1) / 2

    def sum_adjacent_pairs(term_fn) -> Column:
        terms = F.zip_with(
            F.slice(symbols, 1, n - 1), F.slice(symbols, 2, n - 1), term_fn
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, value: acc + value)

    def make_state(last: Column, equal_before: Column, pairs: Column) -> Column:
        return F.struct(
            last.alias("last"), equal_before.alias("equal_before"), pairs.alias("pairs")
        )

    def count_equal_pairs(acc: Column, symbol: Column) -> Column:
        equal_before = F.when(symbol == acc.last, acc.equal_before + 1).otherwise(0)
        return make_state(symbol, equal_before, acc.pairs + equal_before)

    return F.struct(
        n.cast("double").alias("n"),
        F.aggregate(
            F.sort_array(symbols),
            make_state(F.lit(-1), F.lit(0), F.lit(0.0)),
            count_equal_pairs,
        ).pairs.alias("pairs"),
        sum_adjacent_pairs(
            lambda a, b: ((a > midpoint) != (b > midpoint)).cast("double")
        ).alias("moves"),
        sum_adjacent_pairs(lambda a, b: (a - midpoint) * (b - midpoint)).alias(
            "products"
        ),
    )


def _compute_p_values(stats: Column, encoding: Column) -> Column:
    n, k = stats.n, encoding.k
    chi_squared = k * (2 * stats.pairs + n) / n - n
    # The cube root of a chi-squared variable is approximately normal, as is the square root of a Poisson count.
    variance = 2 / (9 * (k - 1))
    chi_squared_z = (F.cbrt(chi_squared / (k - 1)) - 1 + variance) / F.sqrt(variance)
    ordinary_z = 2 * (
        F.sqrt(encoding.coincidence * n * (n - 1) / 2) - F.sqrt(stats.pairs + 0.75)
    )
    runs_z = (2 * stats.moves - (n - 1)) / F.sqrt(n - 1)
    serial_z = stats.products / ((k * k - 1) / 12) / F.sqrt(n - 1)
    return F.struct(
        encoding.label.alias("encoding"),
        bind_once(chi_squared_z, _normal_upper_tail).alias("chi_squared"),
        (2 * bind_once(F.abs(runs_z), _normal_upper_tail)).alias("runs"),
        (2 * bind_once(F.abs(serial_z), _normal_upper_tail)).alias("serial"),
        bind_once(ordinary_z, _normal_upper_tail).alias("ordinary"),
    )


def _combine_p_values(p_values: Column, significance_level: float) -> Column:
    """Combine the three tests with a Bonferroni correction, since runs and serial correlation are not independent."""
    passed = (
        3 * F.least(p_values.chi_squared, p_values.runs, p_values.serial)
        > significance_level
    )
    return p_values.withField(
        "ordinary", F.when(passed, p_values.ordinary).otherwise(1.0)
    )


def _normal_upper_tail(z: Column) -> Column:
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    polynomial = F.lit(0.0)
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        polynomial = (polynomial + coefficient) * t
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * polynomial
    return F.when(z >= 0, tail).otherwise(1 - tail)
