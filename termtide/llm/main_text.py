"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

The visible text of a host's pages is concatenated into one token stream, and a suffix array finds long token runs that
recur on many distinct pages. Text covered by these runs is the host's template and is removed. Unique runs locate the
article and are retained within it. Markup catches what repetition can't: boilerplate on hosts with few pages, rotating
ads and reader comments.

Large hosts are partitioned without affecting the result. A run that is frequent on the host is frequent in at least
one partition, so each partition's suffix array generates candidate runs, which are then counted across all partitions.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from termtide.executors import ship_package, spread
from termtide.llm.arrays import (
    combine_hashes,
    iter_equal_runs,
    hash_bytes,
    hash_word_lists,
    iter_text_slices,
)
from termtide.llm.frames import text_or_empty
from termtide.llm.html_blocks import PageOutline, parse_page
from termtide.llm.suffix_array import (
    compute_coverage_mask,
    count_pages_per_value,
    build_suffix_array,
)
from termtide.llm.urls import extract_host_labels
from termtide.llm.zones import select_article_blocks
from termtide.operators.joins import lookup_join

HOST_PARTITION_KEYS = ["host", "parts", "part"]
PAGE_OVERHEAD_BYTES = 256
(BLOCK_EDGE,) = hash_bytes([b"\n"])
# In a partition with only a few pages, every run is frequent and would have to be counted across all partitions.
MIN_PAGES_PER_PARTITION = 16
MAX_CACHED_PAGES = 1_000_000
PARSED_SCHEMA = "page_id bigint, url string, host string, parts bigint, text string, outline string, identity bigint, copy bigint"
COUNTS_SCHEMA = pa.schema(
    {"host": pa.string(), "parts": pa.int64(), "run": pa.int64(), "pages": pa.int64()}
)
EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "template_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for template detection.

    A run of ``min_tokens`` tokens is template text if it appears on at least ``min_pages`` and at least ``min_share``
    of a host's distinct pages. Tokens are words and block boundaries. Because articles quote each other, text marked
    as main content uses the higher ``content_pages`` and ``content_share`` thresholds, and is left intact if no unique
    run would remain. If ``use_markup`` is false, detection relies on repetition only.
    """

    min_tokens: int = 8
    min_pages: int = 3
    min_share: float = 0.3
    content_pages: int = 10
    content_share: float = 0.9
    use_markup: bool = True


def extract_main_text(
    pages: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    part_bytes: int = 2 << 20,
) -> DataFrame:
    """Extract the main text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``template_chars``. ``text`` holds the retained blocks of the full page,
    one per line, and is empty for null HTML or a template-only page. ``template_chars`` counts the characters removed
    as repeated text. Pages with identical text outside their boilerplate markup, including duplicate rows, count as
    one page but are all returned. Pages without a host are excluded from repetition detection, and ids may be null.
    Other columns are ignored, and empty input returns an empty result. ``part_bytes`` is the target partition size.
    """
    ship_package(pages.sparkSession)
    host = coalesce(array_join(extract_host_labels(col("url")), "."), lit(""))
    pages_df = pages.select(
        col("page_id").cast("long"),
        "url",
        host.alias("host"),
        text_or_empty("html").alias("html"),
    )
    host_bytes = F.sum(octet_length("html") + PAGE_OVERHEAD_BYTES)
    num_partitions = ceil(
        least(host_bytes / part_bytes, count("*") / MIN_PAGES_PER_PARTITION)
    )
    large_hosts_df = (
        pages_df.groupBy("host")
        .agg(num_partitions.alias("parts"))
        .where(col("parts") > 1)
    )
    pages_df = lookup_join(
        pages_df, large_hosts_df, ["host"], "page_id", "left"
    ).fillna({"parts": 1})
    single_partition_df = _clean_single_partition_hosts(
        _parse_and_partition(pages_df.where(col("parts") == 1), config), config
    )
    return single_partition_df.union(
        _clean_multi_partition_hosts(
            _parse_and_partition(pages_df.where(col("parts") > 1), config), config
        )
    )


def _parse_and_partition(pages_df: DataFrame, config: TemplateConfig) -> DataFrame:
    """Parse and hash-partition pages. Each distinct text is counted in one partition; duplicates may land in any."""
    # Sort so that a retried task numbers duplicates identically. Otherwise rows could be duplicated or lost.
    sorted_df = pages_df.sortWithinPartitions(
        xxhash64("page_id", "url"), "page_id", "url", "html"
    )
    parsed_df = sorted_df.mapInArrow(
        lambda batches: _parse(batches, config.use_markup), PARSED_SCHEMA
    )
    return spread(
        parsed_df.withColumn("part", pmod(xxhash64("identity", "copy"), "parts")),
        *HOST_PARTITION_KEYS,
    )


def _clean_single_partition_hosts(
    parsed_df: DataFrame, config: TemplateConfig
) -> DataFrame:
    def remove_template(pages: pa.Table) -> pa.Table:
        stream = TokenStream(pages, config)
        return stream.cleaned(*stream.frequent_runs(), stream.page_count)

    return parsed_df.groupBy(*HOST_PARTITION_KEYS).applyInArrow(
        remove_template, from_arrow_schema(EXTRACTED_SCHEMA)
    )


def _clean_multi_partition_hosts(
    parsed_df: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Find candidate runs, count them and remove the template, in three passes over one shuffle.

    In the counts table, the row with a null ``run`` holds the number of distinct pages.
    """

    def find_candidates(pages: pa.Table) -> pa.Table:
        return _build_counts_table(pages, *TokenStream(pages, config).frequent_runs())

    def count_candidates(pages: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(pages):
            return COUNTS_SCHEMA.empty_table()
        stream = TokenStream(pages, config)
        runs = candidates["run"].to_numpy()
        return _build_counts_table(
            pages, [*runs, None], [*stream.pages_with(runs), stream.page_count]
        )

    def remove_template(pages: pa.Table, totals: pa.Table) -> pa.Table:
        if not len(pages):
            return EXTRACTED_SCHEMA.empty_table()
        run_counts = totals.drop_null()
        host_page_count = pc.max(totals["pages"]).as_py()
        return TokenStream(pages, config).cleaned(
            run_counts["run"].to_numpy(),
            run_counts["pages"].to_numpy(),
            host_page_count,
        )

    def sum_and_replicate(counts_df: DataFrame):
        totals_df = counts_df.groupBy("host", "parts", "run").agg(
            F.sum("pages").alias("pages")
        )
        return totals_df.withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        ).groupBy(*HOST_PARTITION_KEYS)

    partitions = parsed_df.groupBy(*HOST_PARTITION_KEYS)
    candidates_df = partitions.applyInArrow(
        find_candidates, from_arrow_schema(COUNTS_SCHEMA)
    )
    counts_df = partitions.cogroup(sum_and_replicate(candidates_df)).applyInArrow(
        count_candidates, from_arrow_schema(COUNTS_SCHEMA)
    )
    return partitions.cogroup(sum_and_replicate(counts_df)).applyInArrow(
        remove_template, from_arrow_schema(EXTRACTED_SCHEMA)
    )


class TokenStream:
    """Concatenated tokens of a set of pages from one host. Each run is identified by the hash of its tokens."""

    def __init__(self, pages: pa.Table, config: TemplateConfig):
        self._pages, self._template = pages, config
        texts = pages["text"].combine_chunks().cast(pa.string())
        delimited_texts = pc.binary_join_element_wise(
            "\n", pc.replace_substring(texts, "\n", " \n "), "\n", " "
        )
        self._tokens, self._offsets = hash_word_lists(
            pc.split_pattern(delimited_texts, " ")
        )
        lengths = np.diff(self._offsets)
        fits_in_page = np.arange(len(self._tokens)) + config.min_tokens <= np.repeat(
            self._offsets[1:], lengths
        )
        self._starts_run = fits_in_page & bool(pages["host"][0].as_py())
        content_hashes = pages["identity"].to_numpy()
        is_first_copy = pages["copy"].to_numpy() == 0
        self._page_of = np.repeat(
            np.unique(content_hashes, return_inverse=True)[1], lengths
        )
        self._counts = self._starts_run & np.repeat(is_first_copy, lengths)
        self.page_count = len(np.unique(content_hashes[is_first_copy]))

    def frequent_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the runs that appear on at least ``min_share`` of these pages, and their page counts."""
        suffix_order, ranks = build_suffix_array(
            self._tokens, self._template.min_tokens
        )
        page_counts = count_pages_per_value(
            ranks[self._counts], self._page_of[self._counts], len(ranks)
        )
        frequent_ranks = np.flatnonzero(
            page_counts >= max(1, self._template.min_share * self.page_count)
        )
        return (
            self._runs_at(
                suffix_order[ranks.searchsorted(frequent_ranks, sorter=suffix_order)]
            ),
            page_counts[frequent_ranks],
        )

    def pages_with(self, runs: np.ndarray) -> np.ndarray:
        """Count the distinct pages in this stream that contain each run."""
        starts, run_indices = self._find(runs, self._counts)
        return count_pages_per_value(run_indices, self._page_of[starts], len(runs))

    def cleaned(
        self, runs: np.ndarray, pages: np.ndarray, host_page_count: int
    ) -> pa.Table:
        """Return the pages with template text removed. ``pages`` holds the host-wide page count of each run."""
        config = self._template
        run_length = self._template.min_tokens
        min_page_count = max(config.min_pages, config.min_share * host_page_count)
        starts, run_indices = self._find(
            runs[pages >= min_page_count], self._starts_run
        )
        frequency = np.zeros(len(self._tokens), np.int64)
        frequency[starts] = pages[pages >= min_page_count][run_indices]
        template_mask = compute_coverage_mask(frequency > 0, run_length)
        strict_template_mask = compute_coverage_mask(
            frequency
            >= max(config.content_pages, config.content_share * host_page_count),
            run_length,
        )

        boundaries = np.flatnonzero(self._tokens == BLOCK_EDGE)
        block_sizes = np.diff(boundaries) - 1
        unique_counts = np.diff(
            np.cumsum(~template_mask & (self._tokens != BLOCK_EDGE))[boundaries]
        )
        texts = []
        removed_chars = np.zeros(len(self._pages), np.int64)
        parsed_pages = zip(
            self._pages["text"].to_pylist(), self._pages["outline"].to_pylist()
        )
        for page_index, ((text, outline), first_block) in enumerate(
            zip(parsed_pages, boundaries.searchsorted(self._offsets).tolist())
        ):
            outline = PageOutline(*json.loads(outline))
            page_slice = slice(first_block, first_block + len(outline.regions))
            article_mask, is_marked_content = select_article_blocks(
                outline,
                block_sizes[page_slice].tolist(),
                unique_counts[page_slice].tolist(),
            )
            blocks = list(compress(text.split("\n"), article_mask))
            removal_mask = strict_template_mask if is_marked_content else template_mask
            texts.append("\n".join(blocks))
            if removal_mask[
                self._offsets[page_index] : self._offsets[page_index + 1]
            ].any():
                cleaned_text, has_unique_run = _remove_template_runs(
                    blocks,
                    boundaries[page_slice][article_mask] + 1,
                    removal_mask,
                    run_length,
                )
                if has_unique_run or not is_marked_content:
                    texts[page_index], removed_chars[page_index] = cleaned_text, len(
                        texts[page_index]
                    ) - len(cleaned_text)
        columns = {
            "text": pa.array(texts, pa.string()),
            "template_chars": removed_chars,
        }
        return pa.table(
            {"page_id": self._pages["page_id"], "url": self._pages["url"], **columns}
        )

    def _find(
        self, runs: np.ndarray, start_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions allowed by ``start_mask`` where one of ``runs`` starts, and the matching run indices."""
        starts = np.flatnonzero(start_mask & bool(len(runs)))
        run_indices = (
            pc.index_in(self._runs_at(starts), pa.array(runs))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        return starts[run_indices >= 0], run_indices[run_indices >= 0]

    def _runs_at(self, starts: np.ndarray) -> np.ndarray:
        return combine_hashes(
            self._tokens[offset:][starts] for offset in range(self._template.min_tokens)
        ).view(np.int64)


def _remove_template_runs(
    blocks: list[str], starts: np.ndarray, removal_mask: np.ndarray, min_tokens: int
) -> tuple[str, bool]:
    """Remove masked runs from the blocks. Return the remaining text and whether it contains an unmasked run.

    A run spans at least ``min_tokens`` tokens or a whole block. Shorter masked spans are retained because they are
    only adjacent to the template.
    """
    cleaned_blocks, has_unique_run = [], False
    for block, start in zip(blocks, starts.tolist()):
        words = block.split(" ")
        keep_mask = ~removal_mask[start : start + len(words)]
        spans = (
            [slice(0, len(words))]
            if keep_mask.all()
            else list(iter_equal_runs(keep_mask))
        )
        for span in spans:
            is_run = span.stop - span.start >= min(min_tokens, len(words))
            has_unique_run = has_unique_run or (is_run and keep_mask[span.start])
            keep_mask[span] |= not is_run
        cleaned_blocks.append(" ".join(compress(words, keep_mask.tolist())))
    return "\n".join(filter(None, cleaned_blocks)), has_unique_run


def _build_counts_table(pages: pa.Table, runs, page_counts) -> pa.Table:
    host_keys = pages.select(["host", "parts"]).take(np.zeros(len(runs), np.int64))
    return host_keys.append_column("run", pa.array(runs, pa.int64())).append_column(
        "pages", pa.array(page_counts, pa.int64())
    )


def _parse(
    batches: Iterator[pa.RecordBatch], use_markup: bool
) -> Iterator[pa.RecordBatch]:
    """Parse each page's visible text and outline. ``copy`` counts its earlier same-host duplicates in this task."""
    seen_counts: dict[int, int] = {}
    for batch in batches:
        for row_slice in iter_text_slices(batch["html"]):
            pages = batch[row_slice]
            texts, outlines, bodies = zip(
                *[_parse_html(html, use_markup) for html in pages["html"].to_pylist()]
            )
            dedup_keys = (
                f"{host} {body}".encode()
                for host, body in zip(pages["host"].to_pylist(), bodies)
            )
            content_hashes = hash_bytes(dedup_keys).view(np.int64)
            copy_indices = []
            for content_hash in content_hashes.tolist():
                copy_indices.append(seen_counts.get(content_hash, 0))
                seen_counts[content_hash] = copy_indices[-1] + 1
            passthrough_columns = {
                name: pages[name] for name in ("page_id", "url", "host", "parts")
            }
            yield pa.record_batch(
                {
                    **passthrough_columns,
                    "text": texts,
                    "outline": outlines,
                    "identity": content_hashes,
                    "copy": copy_indices,
                }
            )
            if len(seen_counts) > MAX_CACHED_PAGES:
                seen_counts.clear()


def _parse_html(html: str, use_markup: bool) -> tuple[str, str, str]:
    """Return a page's visible blocks (one per line), its outline as JSON, and the text used to deduplicate it."""
    blocks, outline = parse_page(html)
    if not use_markup:
        outline = PageOutline(
            outline.parents[:1],
            outline.marks[:1],
            [0] * len(blocks),
            outline.link_words,
        )
    body_blocks = [
        block
        for block, is_boilerplate in zip(blocks, outline.in_furniture())
        if not is_boilerplate
    ]
    return (
        "\n".join(blocks),
        json.dumps(outline, separators=",:"),
        "\n".join(body_blocks or blocks),
    )
