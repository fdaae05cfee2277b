"""Statistical tests for whether a token could have been drawn uniformly from its encoding's alphabet.

The runs test and the serial correlation test follow Knuth, "The Art of Computer Programming", section 3.3.2.
"""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets of common key encodings, ordered from smallest to largest.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# These account for about three quarters of the letters in words and names in European languages.
COMMON_LETTERS = "aeilnorstu"


def _classify_symbol(symbol: str) -> str:
    if not symbol.isalpha():
        return "other"
    return (
        "capital"
        if symbol.isupper()
        else "common" if symbol in COMMON_LETTERS else "rare"
    )


SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate(alphabet)}
    for name, alphabet in ALPHABETS.items()
}
SYMBOL_CLASSES = {
    symbol: _classify_symbol(symbol)
    for alphabet in ALPHABETS.values()
    for symbol in alphabet
}
CLASS_SIZES = {
    name: Counter(map(SYMBOL_CLASSES.get, alphabet))
    for name, alphabet in ALPHABETS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest matching alphabet. Letter-only tokens match only mixed-case alphabets."""
    symbols = set(token)
    min_size = 62 if token.isalpha() else 0
    return next(
        (
            name
            for name, values in SYMBOL_VALUES.items()
            if len(values) >= min_size and symbols <= values.keys()
        ),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the combined p-value: roughly uniform for random tokens, and near 0 if any test rejects randomness."""
    alphabet_size = len(SYMBOL_VALUES[encoding])
    values = [SYMBOL_VALUES[encoding][symbol] for symbol in token]
    p_values = (
        symbol_uniformity_p_value(values, alphabet_size),
        class_uniformity_p_value(token, encoding),
        runs_p_value(values, alphabet_size),
        class_runs_p_value(token, encoding),
        serial_correlation_p_value(values, alphabet_size),
    )
    return (
        -math.expm1(len(p_values) * math.log1p(-min(p_values)))
        if min(p_values) < 1
        else 1.0
    )


def symbol_uniformity_p_value(values: list[int], alphabet_size: int) -> float:
    """Run a chi-squared test that all symbols are equally frequent."""
    sum_squares = sum(count * count for count in Counter(values).values())
    return chi_squared_tail(
        sum_squares * alphabet_size / len(values) - len(values), alphabet_size - 1
    )


def class_uniformity_p_value(token: str, encoding: str) -> float:
    """Run a chi-squared test on symbol classes, which retains power even when most symbols are absent."""
    class_sizes = CLASS_SIZES[encoding]
    expected_per_symbol = len(token) / len(ALPHABETS[encoding])
    observed = Counter(map(SYMBOL_CLASSES.get, token))
    statistic = sum(
        count * count / (expected_per_symbol * class_sizes[name])
        for name, count in observed.items()
    ) - len(token)
    return chi_squared_tail(statistic, len(class_sizes) - 1)


def runs_p_value(values: list[int], alphabet_size: int) -> float:
    """Test the number of runs in the lower and upper halves of the alphabet."""
    num_pairs = len(values) - 1
    transitions = sum(
        prev != curr
        for prev, curr in pairwise(2 * value >= alphabet_size for value in values)
    )
    return _two_sided_p_value(
        max(0, abs(2 * transitions - num_pairs) - 1) / math.sqrt(num_pairs)
    )


def class_runs_p_value(token: str, encoding: str) -> float:
    """Test for too few runs of uppercase, lowercase and other symbols, as is typical of names, dates and paths."""
    sizes = CLASS_SIZES[encoding]
    num_pairs = len(token) - 1
    probs = [
        size / sizes.total()
        for size in (sizes["capital"], sizes["common"] + sizes["rare"], sizes["other"])
    ]
    pair_prob, triple_prob = (sum(prob**power for prob in probs) for power in (2, 3))
    variance = num_pairs * pair_prob * (1 - pair_prob) + 2 * (num_pairs - 1) * (
        triple_prob - pair_prob**2
    )
    matches = sum(
        prev == curr
        for prev, curr in pairwise(
            symbol.isupper() - symbol.islower() for symbol in token
        )
    )
    return (
        math.erfc((matches - num_pairs * pair_prob) / math.sqrt(2 * variance)) / 2
        if variance
        else 1.0
    )


def serial_correlation_p_value(values: list[int], alphabet_size: int) -> float:
    """Test that consecutive symbols are uncorrelated."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    sum_products = sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values))
    return _two_sided_p_value(sum_products / variance / math.sqrt(len(values) - 1))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty approximation."""
    if statistic <= 0 or not dof:
        return 1.0
    variance = 2 / (9 * dof)
    return (
        math.erfc((math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(2 * variance))
        / 2
    )


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
