"""All keys, passwords and tokens in this file are synthetic test data."""

import hashlib
import math
import random
import re
from itertools import accumulate, pairwise
from statistics import NormalDist, correlation

import pytest
from pyspark.sql.functions import col
from termtide.llm.randomness import (
    ENCODINGS,
    SYMBOLS_BY_FREQUENCY,
    run_randomness_tests,
    compute_fdr_cutoffs,
    score_randomness,
)
from termtide.llm.spans import prefix_sums
from tests.compare import rows_of

ALPHABETS = {encoding.name: encoding.alphabet for encoding in ENCODINGS}
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
IDENTIFIER_WORDS = """abstract account adapter buffer builder cache client config context default element event factory filter
    handler index instance listener manager message network object parser provider query request response service
    session stream table update value window worker""".split()


def key(seed, encoding: str, length: int) -> str:
    return "".join(
        random.Random(f"{seed} {encoding} {length}").choices(
            ALPHABETS[encoding], k=length
        )
    )


def generate_benign_tokens(count: int) -> list[str]:
    rng, tokens = random.Random(0), []
    styles = [
        "".join,
        "_".join,
        "/".join,
        "-".join,
        lambda parts: "".join(map(str.title, parts)),
    ]
    for i in range(count):
        token = styles[i % 5](rng.sample(IDENTIFIER_WORDS, rng.randint(4, 7)))
        tokens.append(token.upper() if i % 7 == 0 else token + str(i) * (i % 3 == 0))
    return [
        *tokens,
        "0123456789" * 3,
        "0" * 40,
        "DEADBEEF" * 5,
        "A1" * 20,
        *ALPHABETS.values(),
    ]


def compute_token_statistics(token: str) -> tuple | None:
    """Return the encoding, cell count, and chi-square, runs and serial correlation statistics, using textbook definitions."""
    encoding = next(
        (candidate for candidate in ENCODINGS if set(token) <= set(candidate.alphabet)),
        None,
    )
    if encoding is None or len(token) < 8:
        return None
    n, k = len(token), len(encoding.alphabet)
    num_cells = min(k, n // 4)
    symbols = [symbol for symbol in SYMBOLS_BY_FREQUENCY if symbol in encoding.alphabet]
    symbol_groups = [
        symbols[cell * k // num_cells : (cell + 1) * k // num_cells]
        for cell in range(num_cells)
    ]
    chi_square = sum(
        (sum(map(token.count, group)) - n * len(group) / k) ** 2 / (n * len(group) / k)
        for group in symbol_groups
    )
    values = list(map(encoding.alphabet.index, token))
    in_upper_half = [value >= k / 2 for value in values]
    num_runs = 1 + sum(a != b for a, b in pairwise(in_upper_half))
    mixed_pairs = 2 * sum(in_upper_half) * (n - sum(in_upper_half))
    runs_z = (
        (num_runs - mixed_pairs / n - 1)
        / math.sqrt(mixed_pairs * (mixed_pairs - n) / (n * n * (n - 1)))
        if mixed_pairs
        else -math.sqrt(n)
    )
    serial_correlation = (
        correlation(values, values[1:] + values[:1]) if len(set(values)) > 1 else 1.0
    )
    return (
        encoding,
        num_cells,
        chi_square,
        runs_z,
        (serial_correlation + 1 / (n - 1)) * math.sqrt(n),
    )


def benjamini_hochberg_threshold(evidence_scores: list[int], fdr: float) -> int | None:
    ranked = enumerate(sorted(evidence_scores, reverse=True), 1)
    return min(
        (
            score
            for rank, score in ranked
            if 10 ** (-score / 10) <= fdr * (rank / len(evidence_scores))
        ),
        default=None,
    )


def find_known_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in KNOWN_SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_prefix_sums_match_accumulate(spark):
    arrays = [list(range(3, 3 + length)) for length in (*range(10), 15, 16, 17, 1000)]
    sums_df = spark.createDataFrame(
        [(array,) for array in arrays], "a array<int>"
    ).select(prefix_sums(col("a")))
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(array)) for array in arrays
    ]


def test_statistics_and_evidence_match_reference_formulas(spark):
    tokens = [key(0, name, length) for name in ALPHABETS for length in (8, 21, 40, 300)]
    tokens += [*generate_benign_tokens(40), "short", "a+b-c/d_e" * 3, ""]
    df = spark.createDataFrame([(token,) for token in tokens], "token string")
    for token, stats, randomness in df.select(
        "token", run_randomness_tests(col("token")), score_randomness(col("token"))
    ).collect():
        if compute_token_statistics(token) is None:
            assert stats is None and randomness is None
            continue
        encoding, num_cells, chi_square, runs_z, serial_z = compute_token_statistics(
            token
        )
        assert (stats.encoding, stats.cells) == (encoding.name, num_cells)
        assert (stats.chi_square, stats.runs, stats.serial) == pytest.approx(
            (chi_square, runs_z, serial_z), abs=1e-9
        )
        z_scores = []
        for noncentrality in (0, len(token) * encoding.skew):
            dof = (num_cells - 1 + noncentrality) ** 2 / (
                num_cells - 1 + 2 * noncentrality
            )
            cube_root = math.cbrt(chi_square / (num_cells - 1 + noncentrality))
            z_scores.append(
                NormalDist(1 - 2 / 9 / dof, math.sqrt(2 / 9 / dof)).zscore(cube_root)
            )
        order_z = max(abs(runs_z), abs(serial_z))
        p_value = (
            math.erfc(-max(z_scores[1], order_z - 0.8 * len(token) ** 0.5) / 2**0.5) / 2
        )
        expected = (
            min(-10 * math.log10(p_value), 300)
            if max(z_scores[0], order_z) < 4.5 and p_value < 0.5
            else 0
        )
        assert expected - 1.2 < randomness.evidence <= expected + 0.01


def test_fdr_cutoffs_match_benjamini_hochberg(spark):
    rng = random.Random(1)
    strata = {
        f"share {signal_fraction}": [
            int(-10 * math.log10(rng.random())) + 20 * (rng.random() < signal_fraction)
            for _ in range(500)
        ]
        for signal_fraction in (0, 0.01, 0.2, 0.9)
    }
    rows = [(name, evidence) for name in strata for evidence in strata[name]]
    evidence_df = spark.createDataFrame(rows, "stratum string, evidence int")
    expected = {
        name: benjamini_hochberg_threshold(evidence_scores, 0.05)
        for name, evidence_scores in strata.items()
    }
    assert compute_fdr_cutoffs(evidence_df, 0.05) == {
        name: cutoff for name, cutoff in expected.items() if cutoff is not None
    }
    assert expected["share 0.9"] < expected["share 0.2"]
