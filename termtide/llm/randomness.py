"""Token randomness tests with false discovery rate (FDR) control, implemented as SQL expressions.

A token's encoding is the smallest standard alphabet that contains its symbols. Three tests compare the token with
uniform, independent samples from that alphabet (Knuth, "Seminumerical Algorithms", section 3.3.2): chi-squared
uniformity, runs above and below the alphabet's midpoint, and serial correlation.

Passing these tests is weak evidence, since any short token passes. The hypotheses are therefore reversed, as in an
equivalence test. The null hypothesis is that a token is non-random in at least one way: skewed like words and
identifiers, or correlated like sequential and repeating patterns. Its p-value is the maximum over the three tests and
can only be small for long tokens.
"""

from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    col,
    concat_ws,
    desc,
    exp,
    floor,
    get,
    greatest,
    instr,
    isnotnull,
    least,
    lit,
    log10,
    log2,
    octet_length,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from termtide.llm.frames import collection_literal
from termtide.llm.spans import let


class Encoding(NamedTuple):
    """An alphabet ordered by symbol value. ``skew`` is the minimum chi-squared per symbol of non-random tokens."""

    name: str
    alphabet: str
    skew: float


ENCODINGS = (
    Encoding("decimal", DIGITS, 0.5),
    Encoding("hex", DIGITS + "abcdef", 0.75),
    Encoding("upper_hex", DIGITS + "ABCDEF", 0.75),
    Encoding("lower_case", LOWER, 0.5),
    Encoding("upper_case", UPPER, 0.5),
    Encoding("base32", UPPER + "234567", 0.75),
    Encoding("lower_base32", LOWER + "234567", 0.75),
    Encoding("base36", DIGITS + LOWER, 0.75),
    Encoding("upper_base36", DIGITS + UPPER, 0.75),
    Encoding("letters", UPPER + LOWER, 1.0),
    Encoding("base62", DIGITS + UPPER + LOWER, 1.0),
    Encoding("base64", UPPER + LOWER + DIGITS + "+/", 1.0),
    Encoding("base64url", UPPER + LOWER + DIGITS + "-_", 1.0),
)
# Letters ordered by frequency in English, and all symbols ordered by frequency in words and identifiers.
LETTERS_BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"
SYMBOLS_BY_FREQUENCY = (
    "_-/" + LETTERS_BY_FREQUENCY + LETTERS_BY_FREQUENCY.upper() + DIGITS + "+"
)

# Approximate expected count per cell of the uniformity test. Symbols of similar frequency are pooled to reach it.
EXPECTED_PER_CELL = 4
# Serial correlation threshold at which a token is considered a regular pattern.
REGULARITY = 0.8
# About 1 in 50,000 random tokens reaches this z-score in one of the tests.
NON_RANDOM_Z_SCORE = 4.5
# Evidence is floor(-10 * log10(p-value)). No corpus has enough tokens for values above this cap to matter.
MAX_EVIDENCE = 300
# Normal tail approximation from Abramowitz and Stegun, formula 26.2.17.
TAIL_SCALE = 0.2316419
TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
NORMAL_PDF_AT_ZERO = 0.3989422804014327


def run_randomness_tests(token: Column) -> Column:
    """Return a struct with a token's ``encoding``, ``length`` and test statistics.

    The result is null if the token matches no encoding or has fewer than eight symbols. ``chi_square`` has
    ``cells - 1`` degrees of freedom, and ``runs`` and ``serial`` are z-scores.
    """
    length = octet_length(token)

    def run_tests(encoding: Column) -> Column:
        alphabet_size = F.length(encoding["alphabet"])
        num_cells = least(alphabet_size, (length / EXPECTED_PER_CELL).cast("int"))

        def compute_statistics(values: Column) -> Column:
            return struct(
                encoding["name"].alias("encoding"),
                encoding["skew"].alias("skew"),
                length.alias("length"),
                num_cells.alias("cells"),
                _chi_square(token, encoding["by_use"], num_cells).alias("chi_square"),
                _runs_test_score(values, alphabet_size).alias("runs"),
                _serial_correlation_score(values).alias("serial"),
            )

        values = transform(
            split(token, ""), lambda symbol: instr(encoding["alphabet"], symbol) - 1
        )
        return when(
            encoding.isNotNull() & (num_cells > 1), let(values, compute_statistics)
        )

    return let(_detect_encoding(token), run_tests)


def score_randomness(token: Column) -> Column:
    """Return the ``evidence`` that a token is random and its ``stratum`` (encoding and length bucket)."""

    def compute_evidence(stats: Column) -> Column:
        length, dof = stats["length"], stats["cells"] - 1
        dependence_z = greatest(F.abs(stats["runs"]), F.abs(stats["serial"]))
        z_vs_random = greatest(
            _chi_square_score(stats["chi_square"], dof, lit(0)), dependence_z
        )
        z_vs_non_random = greatest(
            _chi_square_score(stats["chi_square"], dof, length * stats["skew"]),
            dependence_z - REGULARITY * sqrt(length),
        )
        evidence = when(
            z_vs_random < NON_RANDOM_Z_SCORE, let(-z_vs_non_random, _tail_evidence)
        ).otherwise(0)
        stratum = concat_ws(" ", stats["encoding"], floor(2 * log2(length + 0.5)))
        return when(
            stats.isNotNull(),
            struct(stratum.alias("stratum"), evidence.alias("evidence")),
        )

    return let(run_randomness_tests(token), compute_evidence)


def compute_fdr_cutoffs(scores_df: DataFrame, fdr: float) -> dict[str, int]:
    """Return the minimum ``evidence`` per ``stratum`` that the Benjamini-Hochberg procedure accepts at the given FDR.

    Each row is one hypothesis. Strata with no discoveries are omitted. The step-up procedure only needs the row count
    per evidence level, so at most ``MAX_EVIDENCE`` counts are sorted per stratum.
    """
    stratum_window = Window.partitionBy("stratum")
    cumulative_share = F.sum("count").over(
        stratum_window.orderBy(desc("evidence"))
    ) / F.sum("count").over(stratum_window)
    levels_df = (
        scores_df.groupBy("stratum", "evidence")
        .count()
        .withColumn("share", cumulative_share)
    )
    significant_evidence = when(
        F.pow(10, -col("evidence") / 10) <= fdr * col("share"), col("evidence")
    )
    cutoffs_df = levels_df.groupBy("stratum").agg(
        F.min(significant_evidence).alias("cutoff")
    )
    return dict(cutoffs_df.filter(isnotnull("cutoff")).collect())


def _detect_encoding(token: Column) -> Column:
    def match_encoding(encoding: Encoding) -> Column:
        sorted_symbols = sorted(encoding.alphabet, key=SYMBOLS_BY_FREQUENCY.index)
        schema = "struct<name: string, alphabet: string, skew: double, by_use: array<string>>"
        char_class = encoding.alphabet.replace("-", r"\-")
        return when(
            token.rlike(rf"\A[{char_class}]++\z"),
            collection_literal(
                {**encoding._asdict(), "by_use": sorted_symbols}, schema
            ),
        )

    return coalesce(*map(match_encoding, ENCODINGS))


def _chi_square(token: Column, symbols: Column, num_cells: Column) -> Column:
    length = octet_length(token)
    alphabet_size = size(symbols)

    def compute_cell_term(cell: Column) -> Column:
        start, end = (
            (edge * alphabet_size / num_cells).cast("int") for edge in (cell, cell + 1)
        )
        cell_symbols = F.slice(symbols, start + 1, end - start)
        observed = _array_sum(
            transform(
                cell_symbols,
                lambda symbol: length - octet_length(replace(token, symbol)),
            )
        )
        expected = (end - start) / alphabet_size * length
        return (observed - expected) ** 2 / expected

    return _array_sum(transform(sequence(lit(0), num_cells - 1), compute_cell_term))


def _runs_test_score(values: Column, alphabet_size: Column) -> Column:
    """Return the z-score of the Wald-Wolfowitz runs test.

    A token that never crosses its alphabet's midpoint is treated as maximally regular.
    """

    def score_runs(upper_half_flags: Column) -> Column:
        count = size(upper_half_flags)
        upper_count = _array_sum(upper_half_flags)
        num_crossings = size(
            F.filter(
                upper_half_flags, lambda flag, i: flag != get(upper_half_flags, i - 1)
            )
        )

        def standardize(mean: Column) -> Column:
            return try_divide(
                num_crossings - mean, sqrt(mean * (mean - 1) / (count - 1))
            )

        return coalesce(
            let(2 * upper_count * (count - upper_count) / count, standardize),
            -sqrt(count),
        )

    return let(
        transform(values, lambda value: (2 * value >= alphabet_size).cast("int")),
        score_runs,
    )


def _serial_correlation_score(values: Column) -> Column:
    """Return the z-score of the circular lag-1 autocorrelation. A constant sequence is given a correlation of 1."""
    count = size(values)
    mean_correction = _array_sum(values) ** 2 / size(values)
    sum_of_products = _array_sum(
        transform(values, lambda value, i: value * values[(i + 1) % count])
    )
    sum_of_squares = _array_sum(transform(values, lambda value: value * value))
    correlation = coalesce(
        try_divide(sum_of_products - mean_correction, sum_of_squares - mean_correction),
        lit(1.0),
    )
    return (correlation + 1 / (count - 1)) * sqrt(count)


def _chi_square_score(statistic: Column, dof: Column, noncentrality: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty cube-root transform (Abdel-Aty, 1954)."""
    mean = dof + noncentrality
    variance = 2 * (mean + noncentrality) / (9 * mean**2)
    return (cbrt(statistic / mean) - 1 + variance) / sqrt(variance)


def _tail_evidence(score: Column) -> Column:
    """Convert a z-score's upper-tail probability to evidence. Return 0 unless the score is positive."""
    series = sum(
        coefficient / (1 + TAIL_SCALE * score) ** power
        for power, coefficient in enumerate(TAIL_COEFFICIENTS, 1)
    )
    evidence = floor(-10 * log10(NORMAL_PDF_AT_ZERO * exp(-(score**2) / 2) * series))
    return when(score > 0, least(evidence, lit(MAX_EVIDENCE))).otherwise(0).cast("int")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
