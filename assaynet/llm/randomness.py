"""Statistical tests for whether a token is drawn uniformly at random from its encoding's alphabet.

Each test returns a p-value: the probability that a random token of the same length looks at least
as structured. Generated keys therefore have p-values uniformly distributed between 0 and 1, while
names, paths and placeholders have p-values near 0.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    cbrt,
    coalesce,
    greatest,
    instr,
    least,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from assaynet.llm.expressions import let, total

# Common alphabets, smallest first, with characters ordered by digit value. All have an even size.
ALPHABETS = {
    "hex": f"{digits}abcdef",
    "upper_hex": f"{digits}ABCDEF",
    "base32": f"{ascii_uppercase}234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base58": "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz",
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": f"{ascii_uppercase}{ascii_lowercase}{digits}+/",
    "base64url": f"{ascii_uppercase}{ascii_lowercase}{digits}-_",
}

_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^A-Za-z]")
# Normal tail approximation from Abramowitz and Stegun, formula 26.2.19, highest power first.
_NORMAL_TAIL_COEFFICIENTS = (
    0.0000053830,
    0.0000488906,
    0.0000380036,
    0.0032776263,
    0.0211410061,
    0.049867347,
    1,
)


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing all the token's characters, or null."""
    matches = (
        when(btrim(token, lit(chars)) == "", name) for name, chars in ALPHABETS.items()
    )
    return coalesce(*matches)


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of the p-values ``symbols``, ``classes``, ``runs`` and ``serial``.

    The first two are chi-squared uniformity tests, over individual characters and over character
    classes (lower case, upper case, other). The class test retains its statistical power on tokens
    shorter than their alphabet.
    """

    def compute_p_values(alphabet: Column) -> Column:
        midpoint = (length(alphabet) + 1) / 2
        centred = transform(
            split(token, ""), lambda char: instr(alphabet, char) - midpoint
        )
        return let(
            let(centred, _neighbour_products),
            lambda products: struct(
                _symbol_uniformity_p_value(token, alphabet).alias("symbols"),
                _class_uniformity_p_value(token, alphabet).alias("classes"),
                _runs_p_value(products).alias("runs"),
                _serial_correlation_p_value(products, length(alphabet)).alias("serial"),
            ),
        )

    alphabets = map_from_arrays(lit(list(ALPHABETS)), lit(list(ALPHABETS.values())))
    return let(alphabets[encoding], compute_p_values)


def overall_p_value(p_values: Column) -> Column:
    """Return the minimum of the four :func:`run_randomness_tests` p-values, Sidak-corrected."""
    min_p_value = let(p_values, lambda p: least(p.symbols, p.classes, p.runs, p.serial))
    return 1 - F.pow(1 - min_p_value, 4)


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Test Pearson's statistic against a chi-squared fit to its exact first three moments.

    Short tokens have sparse counts, so the statistic is more skewed than it is asymptotically.
    """
    n = octet_length(token).cast("double")
    k = octet_length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda char: F.pow(n - octet_length(replace(token, char)), 2),
    )
    excess = total(squared_counts) * k / n - n - (k - 1)
    scale = 2 * n / (k + 2 * n - 6)
    dof = (k - 1) * greatest(n - 1, lit(1)) / n * F.pow(scale, 2)
    return _chi_squared_tail(dof + scale * excess, dof)


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    def compute_term(pattern: Column) -> Column:
        expected = regexp_count(alphabet, pattern) / length(alphabet) * length(token)
        return try_divide(F.pow(regexp_count(token, pattern) - expected, 2), expected)

    terms = array_compact(
        array(*(compute_term(lit(pattern)) for pattern in _CHARACTER_CLASSES))
    )
    return let(terms, lambda values: _chi_squared_tail(total(values), size(values) - 1))


def _neighbour_products(centred: Column) -> Column:
    n_pairs = size(centred) - 1
    return zip_with(
        F.slice(centred, 1, n_pairs), F.slice(centred, 2, n_pairs), lambda a, b: a * b
    )


def _runs_p_value(products: Column) -> Column:
    """Apply a runs test: random characters switch alphabet halves with probability 0.5."""
    n_sign_changes = size(F.filter(products, lambda product: product < 0))
    n = size(products)
    return 2 * _normal_tail(F.abs(2.0 * n_sign_changes - n) / sqrt(greatest(n, lit(1))))


def _serial_correlation_p_value(products: Column, alphabet_size: Column) -> Column:
    variance = (F.pow(alphabet_size, 2) - 1) / 12
    std_dev = variance * sqrt(greatest(size(products), lit(1)))
    return 2 * _normal_tail(F.abs(total(products)) / std_dev)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper tail probability using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z: Column) -> Column:
    def approximate_tail(z: Column) -> Column:
        polynomial = reduce(
            lambda acc, coeff: acc * F.abs(z) + coeff, _NORMAL_TAIL_COEFFICIENTS
        )
        return F.abs((z < 0).cast("double") - F.pow(polynomial, -16) / 2)

    return let(z, approximate_tail)
