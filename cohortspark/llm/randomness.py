"""Statistical randomness tests for strings, implemented as column expressions.

These are the classic frequency, runs and serial correlation tests (Knuth, 1997). Each string is
tested against the alphabet of the narrowest encoding that matches it.
"""

import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    concat,
    instr,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from cohortspark.functions.arrays import constant, let

# (name, regex, alphabet) for each encoding, narrowest first. A single-case string with no digits
# is far more likely to be a word than a key, so it falls through to base62, where the missing
# symbols lower its p-value.
ENCODINGS = (
    ("hex", "[0-9a-f]+", digits + "abcdef"),
    ("hex", "[0-9A-F]+", digits + "ABCDEF"),
    ("base32", "(?=.*[2-7])[2-7A-Z]+", "234567" + ascii_uppercase),
    ("base36", "(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    ("base36", "(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    ("base62", "[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase),
    ("base64", "[0-9A-Za-z+/]+", "+/" + digits + ascii_uppercase + ascii_lowercase),
)

# Short strings have too few symbols to fill one bin per alphabet symbol, so uniformity is also
# tested over these coarser character classes.
SYMBOL_CLASSES = (
    "[+/]",
    "[0-9]",
    "[AEIOUaeiou]",
    "[B-DF-HJ-NP-TV-Z]",
    "[b-df-hj-np-tv-z]",
)

TESTS = ("p_symbols", "p_classes", "p_runs", "p_serial")

# Polynomial coefficients for approximating erfc to within 3e-7 (Abramowitz and Stegun, 7.1.28).
ERFC_COEFFICIENTS = (
    1.0,
    0.0705230784,
    0.0422820123,
    0.0092705272,
    0.0001520143,
    0.0002765672,
    0.0000430638,
)


def randomness_tests(token: Column) -> Column:
    """Return a struct of the token's ``encoding``, each test's p-value and a combined ``p_value``.

    ``token`` must have at least two base64 or URL-safe base64 symbols. The p-values are roughly
    uniform for random tokens, and close to zero for words, counters and padding. The combined
    p-value is the minimum, corrected for multiple testing (Šidák, 1967).
    """

    def run_tests(symbols: Column, encoding: Column) -> Column:
        classes = encoding["classes"]
        alphabet = encoding["alphabet"]
        midpoint = (length(alphabet) + 1) / 2
        centred = transform(
            split(symbols, ""), lambda char: instr(alphabet, char) - midpoint
        )
        return let(
            centred,
            lambda values: struct(
                encoding["name"].alias("encoding"),
                _uniformity_test(symbols, split(alphabet, ""), alphabet).alias(
                    "p_symbols"
                ),
                _uniformity_test(symbols, classes, alphabet).alias("p_classes"),
                _runs_test(values).alias("p_runs"),
                _serial_correlation_test(values, length(alphabet)).alias("p_serial"),
            ),
        )

    def combine_p_values(results: Column) -> Column:
        min_p_value = least(*(results[test] for test in TESTS))
        return results.withField("p_value", 1 - F.pow(1 - min_p_value, len(TESTS)))

    def evaluate(symbols: Column) -> Column:
        return let(
            let(
                _detect_encoding(symbols), lambda encoding: run_tests(symbols, encoding)
            ),
            combine_p_values,
        )

    return let(translate(token, "-_", "+/"), evaluate)


def _detect_encoding(symbols: Column) -> Column:
    def build_encoding_struct(name: str, alphabet: str) -> Column:
        classes = [
            "".join(re.findall(char_class, alphabet)) for char_class in SYMBOL_CLASSES
        ]
        fields = {
            "name": name,
            "alphabet": alphabet,
            "classes": list(filter(None, classes)),
        }
        return constant(
            fields, "struct<name:string,alphabet:string,classes:array<string>>"
        )

    cases = [
        when(symbols.rlike(f"^{pattern}$"), build_encoding_struct(name, alphabet))
        for name, pattern, alphabet in ENCODINGS
    ]
    return coalesce(*cases)


def _uniformity_test(symbols: Column, bins: Column, alphabet: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test over bins that partition the alphabet."""
    n = octet_length(symbols)

    def add_bin_term(statistic: Column, bin_symbols: Column) -> Column:
        class_count = regexp_count(symbols, concat(lit("["), bin_symbols, lit("]")))
        symbol_count = n - octet_length(replace(symbols, bin_symbols))
        expected = n / length(alphabet) * length(bin_symbols)
        observed = when(length(bin_symbols) == 1, symbol_count).otherwise(class_count)
        return statistic + F.pow(observed - expected, 2) / expected

    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    dof = size(bins) - 1
    variance = 2 / (9 * dof)
    cube_root = cbrt(aggregate(bins, lit(0.0), add_bin_term) / dof)
    return _normal_tail((cube_root - 1 + variance) / sqrt(variance))


def _runs_test(values: Column) -> Column:
    """Return the p-value of a runs test over the lower and upper halves of the alphabet.

    Under the null hypothesis, each step ends the current run with probability 1/2.
    """
    sign_sum = _sum_adjacent_pairs(values, lambda left, right: signum(left * right))
    return 2 * _normal_tail(F.abs(sign_sum) / sqrt(size(values) - 1))


def _serial_correlation_test(values: Column, n_symbols: Column) -> Column:
    """Return the p-value of the lag-1 autocorrelation, approximated as normal with mean zero."""
    variance = (n_symbols * n_symbols - 1) / 12
    product_sum = _sum_adjacent_pairs(values, lambda left, right: left * right)
    return 2 * _normal_tail(F.abs(product_sum) / variance / sqrt(size(values) - 1))


def _sum_adjacent_pairs(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = size(values) - 1
    terms = zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), pair_fn)
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def _normal_tail(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""

    def upper_tail(z: Column) -> Column:
        x, polynomial = F.abs(z) / 2**0.5, lit(0.0)
        for coefficient in reversed(ERFC_COEFFICIENTS):
            polynomial = polynomial * x + coefficient
        return 0.5 - signum(z) * (1 - F.pow(polynomial, -16)) / 2

    return let(z_score, upper_tail)
