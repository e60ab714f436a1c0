"""Select a page's main content using its markup and the text that is unique to the page.

Markup defines the candidate zones, which are scored by unique word count. A zone is a content element or the page root.
"""

from collections import Counter
from collections.abc import Sequence

from termtide.llm.html_blocks import ROOT_REGION, RegionType, PageOutline

# Overriding the markup requires at least a sentence's worth of unique words.
MIN_SENTENCE_WORDS = 8
CONTENT_MARKS = (RegionType.MAIN, RegionType.ARTICLE)


def select_article_blocks(
    outline: PageOutline, word_counts: Sequence[int], unique_counts: Sequence[int]
) -> tuple[list[bool], bool]:
    """Return a mask of the article's blocks and whether markup identifies it, given per-block word counts.

    Selects the content element with the most unique words, plus any article with at least half as many, which
    excludes teasers. The page root is selected instead if there is no content element, or if it exceeds twice the best
    count plus two sentences. Link text does not count as unique.
    """
    region_unique = [0] * len(outline.marks)
    region_words = [0] * len(outline.marks)
    for region, link_word_count, count, unique_count in zip(
        outline.regions, outline.link_words, word_counts, unique_counts
    ):
        region_unique[region] += max(unique_count - link_word_count, 0)
        region_words[region] += count
    zones = _assign_zones(outline, region_unique, region_words)
    zone_scores = Counter()
    for region in set(outline.regions):
        zone_scores[zones[region]] += region_unique[region]
    content_scores = {
        zone: count
        for zone, count in zone_scores.items()
        if zone not in (None, ROOT_REGION)
    }
    best = max(
        content_scores,
        key=lambda zone: (content_scores[zone], outline.marks[zone], -zone),
        default=ROOT_REGION,
    )
    if best == ROOT_REGION or zone_scores[ROOT_REGION] > 2 * (
        content_scores[best] + MIN_SENTENCE_WORDS
    ):
        return [zones[region] == ROOT_REGION for region in outline.regions], False
    articles = (
        zone
        for zone in content_scores
        if outline.marks[zone] == RegionType.ARTICLE
        and 2 * content_scores[zone] >= content_scores[best]
    )
    selected_zones = {best, *articles}
    return [zones[region] in selected_zones for region in outline.regions], True


def _assign_zones(
    outline: PageOutline, unique_counts: list[int], word_counts: list[int]
) -> list[int | None]:
    """Return the zone of each region, or ``None`` for boilerplate.

    A suspected boilerplate region inside a content element is kept if its text is mostly unique. Outside one, it is
    treated as a wrapper if it holds the only content element or most of the page's unique text. Definite boilerplate
    is dropped, except that a page's only article can be recovered from within it.
    """
    parents, marks = outline.parents, outline.marks
    subtree_unique, word_counts, content_counts = (
        _subtree_totals(outline, counts)
        for counts in (unique_counts, word_counts, [m in CONTENT_MARKS for m in marks])
    )
    excluded_content = [
        region
        for region, mark in enumerate(marks)
        if mark in CONTENT_MARKS and not content_counts[ROOT_REGION]
    ]
    recovered = (
        excluded_content
        if len(excluded_content) == 1
        and subtree_unique[excluded_content[0]]
        >= 2 * subtree_unique[ROOT_REGION] + MIN_SENTENCE_WORDS
        else []
    )
    zones = [ROOT_REGION]
    for region, (parent, mark) in enumerate(zip(parents[1:], marks[1:]), 1):
        parent_zone = zones[parent]
        if region in recovered:
            zones.append(region)
        elif parent_zone is None or mark == RegionType.FURNITURE:
            zones.append(None)
        elif mark in CONTENT_MARKS:
            zones.append(
                parent_zone if marks[parent_zone] == RegionType.ARTICLE else region
            )
        elif parent_zone != ROOT_REGION:
            zones.append(
                parent_zone
                if content_counts[region]
                or 2 * subtree_unique[region] > word_counts[region]
                else None
            )
        else:
            has_most_unique = (
                2 * subtree_unique[region] > subtree_unique[ROOT_REGION]
                and subtree_unique[region] >= MIN_SENTENCE_WORDS
            )
            has_all_content = content_counts[region] == content_counts[ROOT_REGION]
            is_wrapper = (
                (has_most_unique or has_all_content)
                if content_counts[region]
                else (has_most_unique and has_all_content)
            )
            zones.append(ROOT_REGION if is_wrapper else None)
    return zones


def _subtree_totals(outline: PageOutline, counts: Sequence[int]) -> list[int]:
    """Sum the counts over each region and its descendants, excluding nested definite boilerplate."""
    totals = list(counts)
    for region in reversed(range(1, len(totals))):
        if outline.marks[region] != RegionType.FURNITURE:
            totals[outline.parents[region]] += totals[region]
    return totals
