"""Statistical tests of whether a token was drawn at random from its alphabet, implemented as Spark expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    exp,
    greatest,
    length,
    lit,
    log,
    position,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from devigil.functions.lambdas import let


@dataclass(frozen=True)
class Encoding:
    """A token encoding, with the regex that detects it and its alphabet grouped into character classes."""

    name: str
    pattern: str
    classes: tuple[str, ...]


# The first matching encoding is used. Base32 and base36 require a digit, or any single-case word would match.
ENCODINGS = (
    Encoding("hex", "[0-9a-f]+", (digits, "abcdef")),
    Encoding("hex", "[0-9A-F]+", (digits, "ABCDEF")),
    Encoding("base32", "(?=.*[2-7])[A-Z2-7]+", (ascii_uppercase, "234567")),
    Encoding("base36", "(?=.*[0-9])[0-9A-Z]+", (digits, ascii_uppercase)),
    Encoding("base36", "(?=.*[0-9])[0-9a-z]+", (digits, ascii_lowercase)),
    Encoding("base62", "[0-9A-Za-z]+", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding(
        "base64", "[0-9A-Za-z+/]+", ("+/" + digits, ascii_uppercase, ascii_lowercase)
    ),
)


def score_randomness(token: Column) -> Column:
    """Test the randomness of a token of two or more letters, digits and `+/-_`, with optional `=` padding.

    Returns a struct of the inferred `encoding`, one p-value per test (`symbols`, `classes`, `runs`, `serial`)
    and `p_value`, which combines them using Fisher's method. Small p-values suggest that the token is not random.
    """
    unpadded = translate(token, "-_=", "+/")
    return let(
        unpadded,
        lambda symbols: let(
            _infer_encoding(symbols),
            lambda encoding: _run_randomness_tests(symbols, encoding),
        ),
    )


def _infer_encoding(token: Column) -> Column:
    def prepend_case(fallback: Column, encoding: Encoding) -> Column:
        encoding_struct = struct(
            lit(encoding.name).alias("encoding"),
            lit("".join(encoding.classes)).alias("alphabet"),
            array(*map(lit, encoding.classes)).alias("classes"),
        )
        return when(token.rlike(f"^{encoding.pattern}$"), encoding_struct).otherwise(
            fallback
        )

    return reduce(prepend_case, reversed(ENCODINGS), lit(None))


def _run_randomness_tests(token: Column, encoding: Column) -> Column:
    alphabet = encoding["alphabet"]
    base = length(encoding["alphabet"])

    def run_tests(values: Column) -> Column:
        return array(
            _uniformity_test(values, alphabet, split(alphabet, "")),
            _uniformity_test(values, alphabet, encoding["classes"]),
            _runs_test(values, base),
            _serial_correlation_test(values, base),
        )

    def build_result(p_values: Column) -> Column:
        fields = [
            p_values[i].alias(name)
            for i, name in enumerate(("symbols", "classes", "runs", "serial"))
        ]
        return struct(
            encoding["encoding"].alias("encoding"),
            *fields,
            _fisher_combined_p_value(p_values, len(fields)).alias("p_value"),
        )

    values = transform(split(token, ""), lambda symbol: position(symbol, alphabet) - 1)
    return let(let(values, run_tests), build_result)


def _uniformity_test(values: Column, alphabet: Column, bins: Column) -> Column:
    """Run Pearson's chi-squared test over ranges of the alphabet. A few wide bins preserve power on short tokens."""

    def compute_term(bin_symbols: Column, start: Column) -> Column:
        expected = size(values) * (length(bin_symbols) / length(alphabet))
        observed = let(
            start + length(bin_symbols),
            lambda end: size(F.filter(values, lambda v: (v >= start) & (v < end))),
        )
        return F.pow(observed - expected, 2) / expected

    def add_term(acc: Column, bin_symbols: Column) -> Column:
        return acc + let(
            position(bin_symbols, alphabet) - 1,
            lambda start: compute_term(bin_symbols, start),
        )

    return _chi_squared_tail(aggregate(bins, lit(0.0), add_term), size(bins) - 1)


def _runs_test(values: Column, base: Column) -> Column:
    """Test runs in the lower and upper alphabet halves. In a random token, each step starts a run with probability 1/2."""
    return _lag1_p_value(
        transform(values, lambda value: when(2 * value < base, -1.0).otherwise(1.0))
    )


def _serial_correlation_test(values: Column, base: Column) -> Column:
    return _lag1_p_value(
        transform(
            values,
            lambda value: (value - (base - 1) / 2) / sqrt((base * base - 1) / 12),
        )
    )


def _lag1_p_value(standardized: Column) -> Column:
    """Return the two-sided p-value for the lag-1 autocorrelation of a series with mean 0 and variance 1."""

    def compute_z_score(series: Column) -> Column:
        n_pairs = size(series) - 1
        product_sum = aggregate(
            sequence(lit(1), n_pairs),
            lit(0.0),
            lambda acc, i: acc + series[i - 1] * series[i],
        )
        return F.abs(product_sum) / sqrt(n_pairs)

    return 2 * _normal_tail(let(standardized, compute_z_score))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal survival function (Borjesson-Sundberg). Relative error stays under 0.3% far into the tail."""

    def compute_tail(z: Column) -> Column:
        tail_prob = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z < 0, 1 - tail_prob).otherwise(tail_prob)

    return let(z_score, compute_tail)


def _fisher_combined_p_value(p_values: Column, n_tests: int) -> Column:
    neg_log_sum = aggregate(
        p_values, lit(0.0), lambda acc, p: acc - log(greatest(p, lit(1e-60)))
    )
    return let(
        neg_log_sum,
        lambda x: exp(-x)
        * sum(F.pow(x, k) / math.factorial(k) for k in range(n_tests)),
    )
