"""Tests for jobs with no reference SQL: estimates are checked against error bounds, near misses against brute force."""

import unicodedata
from collections import Counter, defaultdict

from termtide.analytics import queries
from termtide.audits.queries import near_miss_keywords
from tests.compare import assert_rows_equal, fetch_rows, rows_of
from tests.scenario import Scenario


def test_distinct_keywords_are_within_five_percent(spark, input_dir):
    exact_keywords = defaultdict(set)
    query = "SELECT country, period, lower(keywords) FROM history_rows WHERE period IS NOT NULL AND keywords IS NOT NULL"
    for country, period, keyword in fetch_rows(input_dir, query):
        for group in [
            ("month", country, period),
            ("country", country, None),
            ("all", None, None),
        ]:
            exact_keywords[group].add(keyword)
    estimates = {
        row[:3]: row[3]
        for row in rows_of(queries.approx_distinct_keywords(spark, input_dir))
    }
    assert estimates.keys() == exact_keywords.keys()
    for group, keywords in exact_keywords.items():
        assert abs(estimates[group] - len(keywords)) <= max(1, 0.05 * len(keywords))


def test_new_months_are_merged_into_stored_sketches(spark, tmp_path, out):
    for name, month, keywords in [
        ("first", "Oct", "abc"),
        ("second", "Nov", "cd"),
        ("late rows", "Nov", "de"),
    ]:
        scenario = Scenario()
        for keyword in keywords:
            scenario.history("SG", keyword, month, 2021, 1)
        estimates_df = queries.approx_distinct_keywords(
            spark, scenario.write(tmp_path / name), out
        )
    assert_rows_equal(
        estimates_df,
        [("month", 3), ("month", 3), ("country", 5), ("all", 5)],
        "level",
        "keyword_estimate",
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, input_dir):
    query = "SELECT country, year, list(search_volume) FROM observations WHERE search_volume IS NOT NULL GROUP BY ALL"
    volumes_by_group = {
        (country, year): volumes
        for country, year, volumes in fetch_rows(input_dir, query)
    }
    rows = rows_of(queries.approx_volume_quantiles(spark, input_dir))
    assert {row[:3] for row in rows} == {
        (*group, percentile)
        for group in volumes_by_group
        for percentile in (25, 50, 75, 90, 99)
    }
    for country, year, percentile, count, estimate in rows:
        volumes = volumes_by_group[country, year]
        assert count == len(volumes) and estimate in volumes
        assert (
            100 * sum(volume < estimate for volume in volumes)
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(volume <= estimate for volume in volumes)
            >= (percentile - 0.5) * count
        )


def test_frequent_words_are_complete_and_within_error_bounds(spark, input_dir):
    exact_counts = defaultdict(Counter)
    for market, keyword in fetch_rows(
        input_dir, "SELECT market, keywords FROM feed_rows WHERE keywords IS NOT NULL"
    ):
        exact_counts[market].update(keyword.split())
    rows = rows_of(queries.approx_frequent_words(spark, input_dir))
    frequent_words = {
        (market, word)
        for market, counts in exact_counts.items()
        for word in counts
        if 100 * counts[word] >= counts.total()
    }
    assert frequent_words and frequent_words <= {row[:2] for row in rows}
    for market, word, total, estimate in rows:
        assert total == exact_counts[market].total()
        assert (
            exact_counts[market][word] >= 0.005 * total
            and abs(estimate - exact_counts[market][word]) <= 0.001 * total
        )


def test_near_misses_match_brute_force(spark, input_dir):
    def normalize(keyword: str) -> str:
        return " ".join(unicodedata.normalize("NFKC", keyword).lower().split())

    unmatched = fetch_rows(
        input_dir,
        "FROM catalog_keywords ANTI JOIN feed_keywords USING (market, keywords)",
    )
    expected = [
        (
            market,
            catalog_keyword,
            feed_keyword,
            normalize(catalog_keyword),
            row_count,
            volume,
        )
        for market, feed_keyword, row_count, volume in fetch_rows(
            input_dir, "FROM feed_keywords"
        )
        for catalog_market, catalog_keyword in unmatched
        if catalog_market == market
        and normalize(catalog_keyword) == normalize(feed_keyword) != ""
    ]
    assert expected
    assert_rows_equal(near_miss_keywords(spark, input_dir), expected)
