"""Tests for the forecasting, clustering, grouping and theme models, including evaluation on held-out data."""

import math
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit, lower, when, zeroifnull

from termtide.functions.periods import make_period
from termtide.models import forecast, grouping, queries
from termtide.operators.joins import null_safe_join
from termtide.plans.inputs import Inputs, read_history
from termtide.schema import REQUIRED_HEADERS
from tests.compare import assert_rows_equal, fetch_rows, sort_rows, rows_of
from tests.scenario import Scenario

TIMELINES_SQL = """
    SELECT country, keywords, list(period ORDER BY period), list(volume ORDER BY period)
    FROM keyword_volumes WHERE volume >= 0 GROUP BY country, keywords
"""


def test_forecasts_cover_all_series_with_enough_history(spark, input_dir):
    rows = rows_of(queries.forecast_keyword_volume(spark, input_dir))
    time_series = fetch_rows(input_dir, TIMELINES_SQL)
    expected = [
        (*key, periods[-1], volumes[-1])
        for *key, periods, volumes in time_series
        if len(volumes) >= 24
    ]
    assert [row[:4] for row in rows] == sort_rows(expected)
    assert all(math.isfinite(value) and value >= 0 for row in rows for value in row[4:])


def test_backtest_beats_naive_baseline_without_target_leakage(spark, sample_dir):
    history_df = read_history(spark, sample_dir)
    forecast_df = forecast.forecast(history_df)
    previous_volumes = {
        (country, keyword): volumes[-2:][0]
        for country, keyword, _, volumes in fetch_rows(sample_dir, TIMELINES_SQL)
    }
    actual, backtest, naive = np.log1p(
        [(row[3], row[4], previous_volumes[row[:2]]) for row in rows_of(forecast_df)]
    ).T
    assert (
        len(actual) > 500
        and np.abs(backtest - actual).mean() <= 0.9 * np.abs(naive - actual).mean()
    )

    holdout_df = forecast_df.select(
        "country",
        col("keywords").alias("folded"),
        "last_period",
        lit(1000).alias("extra"),
    )
    keyed_df = history_df.withColumns(
        {"folded": lower("keywords"), "last_period": make_period()}
    )
    perturbed_df = null_safe_join(
        keyed_df, holdout_df, ["country", "folded", "last_period"], "left"
    )
    perturbed_df = perturbed_df.withColumn(
        "search_volume", col("search_volume") + zeroifnull("extra")
    )
    columns = ("country", "keywords", "backtest")
    assert rows_of(forecast.forecast(perturbed_df), *columns) == rows_of(
        forecast_df, *columns
    )


def test_constant_series_gets_constant_forecast_and_own_cluster(spark, tmp_path):
    scenario = Scenario()
    for year in (2020, 2021):
        for month in "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split():
            scenario.history(None, "flat", month, year, 50).history(
                "SG", "never", month, year, 0
            )
    input_path = scenario.write(tmp_path)
    predictions_df = queries.forecast_keyword_volume(spark, input_path)
    assert_rows_equal(
        predictions_df,
        [("flat", 50.0, 50.0), ("never", 0.0, 0.0)],
        "keywords",
        "backtest",
        "forecast",
    )
    assert_rows_equal(
        queries.cluster_seasonal_profiles(spark, input_path),
        [("flat", 0, 0.0)],
        "keywords",
        "cluster",
        "distance",
    )


def test_seasonal_profiles_are_assigned_to_nearest_centroid(spark, input_dir):
    expected = {}
    for country, keyword, periods, volumes in fetch_rows(input_dir, TIMELINES_SQL):
        volumes_by_month = [
            [
                volume
                for period, volume in zip(periods, volumes)
                if period.month == month
            ]
            for month in range(1, 13)
        ]
        if all(volumes_by_month) and any(volumes):
            means = np.array(
                [np.mean(month_volumes) for month_volumes in volumes_by_month]
            )
            expected[country, keyword] = means / means.sum()
    rows = rows_of(queries.cluster_seasonal_profiles(spark, input_dir))
    profiles, clusters, distances = (
        np.array([row[i] for row in rows]) for i in (2, 3, 4)
    )
    assert len(rows) == len(expected) and np.allclose(
        profiles, [expected[row[:2]] for row in rows]
    )

    centroid_distances = {
        k: np.linalg.norm(profiles - profiles[clusters == k].mean(axis=0), axis=1)
        for k in set(clusters)
    }
    assert np.allclose(
        distances,
        [centroid_distances[cluster][i] for i, cluster in enumerate(clusters)],
    )
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-12)
        >= 0.99
    )
    if len(rows) >= 500:
        assert set(clusters) == set(range(6))
        assert (distances**2).sum() <= 0.7 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_keywords_get_most_frequent_label_and_suggestion_from_known_labels(
    spark, input_dir
):
    labels_sql = """
        SELECT market, keywords, first(keywords_grouping ORDER BY votes DESC, keywords_grouping)
        FROM (
            SELECT market, keywords, keywords_grouping, count(keywords_grouping) AS votes FROM entries GROUP BY ALL
            UNION ALL SELECT market, keywords, NULL, 0 FROM feed_keywords
        )
        WHERE keywords IS NOT NULL GROUP BY market, keywords
    """
    rows = rows_of(queries.suggest_keyword_grouping(spark, input_dir))
    assert sort_rows(row[:3] for row in rows) == sort_rows(
        fetch_rows(input_dir, labels_sql)
    )
    label_counts = Counter(row[2] for row in rows if row[2])
    assert all(
        suggested in label_counts and 0 < confidence <= 1
        for *_, suggested, confidence in rows
    )
    if label_counts.total() >= 1000:
        error_count = sum(
            label != suggested for _, _, label, suggested, _ in rows if label
        )
        assert error_count <= 0.6 * (label_counts.total() - max(label_counts.values()))


def test_keyword_suggestion_is_independent_of_its_own_labels(spark, messy_dir):
    inputs = Inputs.read(spark, messy_dir)
    is_target = col("keywords") == "gold card"
    relabeled_df = inputs.entries.withColumn(
        "keywords_grouping", when(is_target, "New").otherwise(col("keywords_grouping"))
    )
    before, after = (
        rows_of(
            grouping.suggest_groupings(entries_df, inputs.feed_rows).filter(is_target),
            "market",
            "suggested",
            "confidence",
        )
        for entries_df in (inputs.entries, relabeled_df)
    )
    assert before and before == after


def test_sole_labeled_keyword_gets_no_suggestion(spark, tmp_path):
    input_path = (
        Scenario().track("SG", "gold").primary(1, "SG", [("plan", 1)]).write(tmp_path)
    )
    expected = [
        ("SG", "gold", "Generic", None, None),
        ("SG", "plan", None, "Generic", 1.0),
    ]
    assert_rows_equal(queries.suggest_keyword_grouping(spark, input_path), expected)


def test_themes_span_languages_banks_and_untracked_keywords(spark, tmp_path):
    # The second language is made up for the test.
    products = {"credit card": "zuma telo", "home loan": "kasa pret"}
    header = [*REQUIRED_HEADERS, "EN Translations"]
    banks = ["alfa", "beta", "gamma", "delta"]

    def build_entries(localized: bool) -> list[list]:
        return [
            [
                f"{bank.title()} Bank",
                "S",
                "G",
                f"{bank} {foreign if localized else english}",
                "C",
                "L",
                f"{bank} {english}",
            ]
            for bank in banks
            for english, foreign in products.items()
        ]

    scenario = (
        Scenario()
        .sheet("EN", header, build_entries(False))
        .sheet("XX", header, build_entries(True))
    )
    scenario.primary(
        1,
        "XX",
        [("Kasa Pret", 9), ("zuma telo gratis", 8), ("unrelated", 7), ("alfa", 6)],
    )
    themes_df = queries.discover_keyword_themes(spark, scenario.write(tmp_path)).filter(
        "NOT tracked"
    )
    expected = [
        ("kasa pret", "home loan", 9, 2),
        ("zuma telo gratis", "credit card", 9, 2),
    ]
    expected += [("unrelated", None, None, None), ("alfa", None, None, None)]
    assert_rows_equal(
        themes_df, expected, "keywords", "theme", "theme_keywords", "theme_markets"
    )


def test_themes_have_one_row_per_market_and_keyword(spark, input_dir):
    expected = fetch_rows(
        input_dir,
        "FROM catalog_keywords UNION SELECT market, keywords FROM feed_keywords",
    )
    assert_rows_equal(
        queries.discover_keyword_themes(spark, input_dir),
        expected,
        "market",
        "keywords",
    )


def test_themes_are_complete_phrases_and_exclude_bank_name_fragments(spark, tmp_path):
    theme_by_template = {
        "{} fixed deposit account": "fixed deposit account",
        "{} family trust": "family trust",
        "{} adviser near me": "adviser",
        "{} mutual trust": None,
    }
    banks = ["alfa", "beta", "gamma", "delta"]
    rows = [
        [f"{bank} Mutual Trust", "S", "G", template.format(bank), "C", "L"]
        for bank in banks
        for template in theme_by_template
    ]
    themes_df = queries.discover_keyword_themes(
        spark, Scenario().sheet("EN", REQUIRED_HEADERS, rows).write(tmp_path)
    )
    expected = [
        (template.format(bank), theme)
        for bank in banks
        for template, theme in theme_by_template.items()
    ]
    assert_rows_equal(themes_df, expected, "keywords", "theme")
