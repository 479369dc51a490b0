"""Extract the main text of web pages by removing each host's template.

The token streams of a host's pages are concatenated, and a suffix array finds long runs shared by
many distinct pages. Blocks covered by those runs are dropped as boilerplate; unique blocks are kept.
Markup heuristics catch what repetition can't, such as user comments or a single-page host's menu.

Large hosts are split into shards. A run that occurs on a given fraction of a host's pages occurs on
at least that fraction in some shard, so candidate runs are generated per shard and then counted
across all of the host's pages. The result is therefore independent of the sharding.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    when,
)

from tillstream.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    rolling_hashes,
    windows_within_bounds,
    word_hashes,
)
from tillstream.llm.frames import prepare_skew_join_side, stage, sanitize_text
from tillstream.llm.html_blocks import Outline, parse_blocks
from tillstream.llm.suffix_array import count_streams_per_ngram
from tillstream.llm.tasks import ddl_to_arrow_schema, map_texts
from tillstream.llm.urls import url_host

SHARD_PAGES = 256

_SHARD_BYTES = 16 * 2**20
_MIN_COVERAGE = 0.8
_MIN_UNIQUE_TEXT_SHARE = 0.2
# Minimum share of a page's unique text for an unmarked container to be treated as the article.
_SHARE_WITH_HEADLINE = 0.25
_SHARE_WITHOUT_HEADLINE = 0.4
# Even article blocks count as template if they occur on most of a host's pages and at least this many.
_MIN_PAGES_IN_ARTICLE = 5


@dataclass(frozen=True)
class _Shard:
    """Pages encoded as one token stream, where each block is a start token followed by its words.

    Tokens are salted with their block's layout slot, so the same sentence hashes differently in an
    ad and in the article.
    """

    texts: list[list[bytes]]
    outlines: list[Outline]
    tokens: np.ndarray
    block_bounds: np.ndarray
    first_blocks: np.ndarray

    @classmethod
    def of(cls, pages: pa.Table) -> "_Shard":
        texts = [blocks.splitlines() for blocks in pages["blocks"].to_pylist()]
        outlines = [
            Outline(*json.loads(outline)) for outline in pages["outline"].to_pylist()
        ]
        hashes, offsets = word_hashes(
            [b"<> " + block for page in texts for block in page]
        )
        slots = np.array(
            [slot for outline in outlines for slot in outline.slots], np.uint64
        )
        tokens = hashes + np.repeat(slots, np.diff(offsets))
        return cls(
            texts, outlines, tokens, offsets, lengths_to_offsets([*map(len, texts)])
        )

    @property
    def page_bounds(self) -> np.ndarray:
        return self.block_bounds[self.first_blocks]

    def occurrences(self, runs: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Return the start, page index and run index of each occurrence. `runs` must be sorted."""
        starts, page_indices = windows_within_bounds(self.page_bounds, length)
        run_indices = find_sorted(
            runs, rolling_hashes(self.tokens, length).view(np.int64)[starts]
        )
        return (
            starts[run_indices >= 0],
            page_indices[run_indices >= 0],
            run_indices[run_indices >= 0],
        )

    def covered_blocks(self, starts: np.ndarray, length: int) -> list[set[int]]:
        """Return, per page, the indices of blocks mostly covered by the runs at `starts`."""
        token_mask = np.zeros(len(self.tokens), bool)
        token_mask[starts[:, None] + np.arange(length)] = True
        counts = np.diff(lengths_to_offsets(token_mask)[self.block_bounds])
        block_mask = counts >= _MIN_COVERAGE * np.diff(self.block_bounds)
        return [
            set(np.flatnonzero(x).tolist())
            for x in np.split(block_mask, self.first_blocks[1:-1])
        ]


def _expand_ranges(ranges: Iterable[Sequence[int]]) -> set[int]:
    return {i for span in ranges for i in range(*span)}


def _infer_article_blocks(
    sizes: np.ndarray, outline: Outline, unique_blocks: set[int]
) -> set[int]:
    """Return the blocks of the first container to close with enough of the page's unique text.

    The container must include a headline if the page has a unique one. Falls back to all blocks.
    """
    indices = np.arange(len(sizes))
    headlines = unique_blocks.intersection(outline.headlines)
    size_cumsum = lengths_to_offsets(
        np.where(np.isin(indices, [*unique_blocks - headlines]), sizes, 0)
    )
    headline_cumsum = lengths_to_offsets(np.isin(indices, [*headlines]))
    min_size = size_cumsum[-1] * (
        _SHARE_WITH_HEADLINE if headlines else _SHARE_WITHOUT_HEADLINE
    )
    for start, end in outline.containers:
        has_headline = headline_cumsum[end] > headline_cumsum[start]
        if size_cumsum[end] - size_cumsum[start] >= min_size and (
            has_headline or not headlines
        ):
            return set(range(start, end))
    return set(range(len(sizes)))


def _select_main_blocks(
    sizes: np.ndarray,
    outline: Outline,
    repeated: set[int],
    frequent: set[int],
    boilerplate: set[int],
) -> list[int]:
    """Return the sorted indices of a page's main content blocks.

    `repeated` blocks occur on several of the host's pages, `frequent` blocks on most of them, and
    `boilerplate` blocks on most of them and at least `_MIN_PAGES_IN_ARTICLE`.
    """

    def drop_template(blocks: set[int], template: set[int]) -> set[int]:
        # A page with almost no unique text is a duplicate of another, so keep the shared article.
        remaining = blocks - template
        return (
            remaining
            if sizes[[*remaining]].sum()
            >= _MIN_UNIQUE_TEXT_SHARE * sizes[[*blocks]].sum()
            else blocks
        )

    eligible = set(range(len(sizes))).difference(outline.furniture)
    headlines = eligible.intersection(outline.headlines)
    eligible = eligible & _expand_ranges(outline.mains) or eligible
    articles_with_headline = [
        span for span in outline.articles if not headlines.isdisjoint(range(*span))
    ]
    tagged_blocks = eligible & _expand_ranges(
        articles_with_headline or outline.articles
    )
    prose = (tagged_blocks or eligible) - (set(outline.links) - headlines)
    unique_blocks = drop_template(prose - frequent or prose, repeated)
    region = tagged_blocks or _infer_article_blocks(sizes, outline, unique_blocks) & (
        eligible - (frequent - unique_blocks)
    )

    # Keep repeated blocks and links only if they share a layout slot with the article's paragraphs.
    paragraphs = (region & unique_blocks) - headlines or region & prose
    slots = {outline.slots[i] for i in paragraphs}
    article = {i for i in region if outline.slots[i] in slots}
    preceding_headlines = sorted(
        (headlines - frequent).intersection(range(min(region, default=len(sizes))))
    )
    article.update(region & headlines or preceding_headlines[-1:])
    return sorted(drop_template(article, boilerplate))


def _parse_pages(
    page_ids: pa.Array,
    urls: pa.Array,
    hosts: pa.Array,
    shards: pa.Array,
    html: pa.Array,
):
    texts, outlines = zip(*map(parse_blocks, html.to_pylist()))
    outlines = [json.dumps(outline, separators=",:") for outline in outlines]
    return (
        page_ids,
        urls,
        hosts,
        shards,
        ["\n".join(page).encode() for page in texts],
        outlines,
    )


def _find_candidate_runs(pages: pa.Table, length: int, min_percent: int) -> pa.Table:
    """Return the runs that occur on at least `min_percent` percent of a shard's pages."""
    shard = _Shard.of(pages)
    starts, page_counts = count_streams_per_ngram(
        shard.tokens, shard.page_bounds, length
    )
    is_whole_host = pages["shard"][0].as_py() == 0
    frequent_starts = starts[
        (100 * page_counts >= min_percent * len(pages)) & (page_counts > is_whole_host)
    ]
    runs = rolling_hashes(shard.tokens, length).view(np.int64)[frequent_starts]
    return pa.table({"host": pa.repeat(pages["host"][0], len(runs)), "run": runs})


def _count_candidate_runs(pages: pa.Table, runs: pa.Table, length: int) -> Sequence:
    """Count the pages in a shard that contain each candidate run."""
    _, page_indices, run_indices = _Shard.of(pages).occurrences(
        runs["run"].to_numpy(), length
    )
    counts = np.bincount(
        np.unique(run_indices * len(pages) + page_indices) // len(pages),
        minlength=len(runs),
    )
    return runs["host"], runs["run"], runs["pages"], runs["shards"], counts


def _extract_shard_text(pages: pa.Table, template: pa.Table, length: int) -> Sequence:
    shard = _Shard.of(pages)
    starts, _, run_indices = shard.occurrences(template["run"].to_numpy(), length)
    page_counts, total_pages = (
        template[name].to_numpy()[run_indices] for name in ("holders", "pages")
    )
    is_frequent = 2 * page_counts > total_pages
    frequency_tiers = (
        starts,
        starts[is_frequent],
        starts[is_frequent & (page_counts >= _MIN_PAGES_IN_ARTICLE)],
    )
    covered_by_page = zip(
        *(shard.covered_blocks(tier, length) for tier in frequency_tiers)
    )
    texts, removed_counts = [], []
    for blocks, outline, covered_by_tier in zip(
        shard.texts, shard.outlines, covered_by_page
    ):
        main_indices = _select_main_blocks(
            np.array([*map(len, blocks)], np.int64), outline, *covered_by_tier
        )
        texts.append(b"\n".join(blocks[i] for i in main_indices).decode())
        removed_counts.append(len(covered_by_tier[0].difference(main_indices)))
    return pages["page_id"], pages["url"], texts, removed_counts


def _apply_per_shard(
    parsed_df: DataFrame, runs: DataFrame, shard_fn: Callable, length: int, schema: str
):
    """Apply `shard_fn` to each shard's pages and its host's sorted runs."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_shard(pages: pa.Table, host_runs: pa.Table) -> pa.Table:
        if not len(pages):
            return arrow_schema.empty_table()
        return pa.table(
            list(shard_fn(pages, host_runs.sort_by("run"), length)), schema=arrow_schema
        )

    replicated_runs_df = runs.selectExpr(
        "*", "explode(sequence(int(shards > 0), shards)) AS shard"
    )
    cogrouped = parsed_df.groupBy("host", "shard").cogroup(
        replicated_runs_df.groupBy("host", "shard")
    )
    return cogrouped.applyInArrow(process_shard, schema)


def extract_main_text(
    pages: DataFrame,
    run_tokens: int = 6,
    min_percent: int = 5,
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Extract the main text from `html`, returning `page_id`, `url`, `text` and `n_template_blocks`.

    A host's template consists of all runs of `run_tokens` or more tokens that occur on at least two
    pages and `min_percent` percent of its pages. A repeated passage inside an article is kept as a
    quotation unless it occurs on most pages. Retained blocks are joined by newlines in page order.

    Null or empty HTML produces empty text, and long HTML is not truncated. Pages without a host are
    grouped as a single host. Each input row produces one output row, even with a null or duplicate
    id, and empty input produces an empty result. Other columns are ignored.
    """
    html = sanitize_text("html").alias("html")
    input_df = pages.select(
        col("page_id").cast("bigint"), "url", url_host("url").alias("host"), html
    )
    # Shard ids start at 1; an unsplit host has only shard 0. Large pages mean fewer pages per shard.
    shards_by_count = count("*") / shard_pages
    shards_by_size = least(
        F.sum(octet_length("html")) / _SHARD_BYTES, 4 * shards_by_count
    )
    num_shards = ceil(greatest(shards_by_count, shards_by_size)).cast("int")
    agg_exprs = count("*").alias("pages"), when(num_shards > 1, num_shards).otherwise(
        0
    ).alias("shards")
    host_stats = stage(input_df.groupBy("host").agg(*agg_exprs))
    shard_id = coalesce(pmod(F.hash("page_id", "url"), "shards") + 1, lit(0))
    parsed_df = map_texts(
        input_df.join(
            prepare_skew_join_side(host_stats.rows.filter("shards > 0")), "host", "left"
        ).select("page_id", "url", "host", shard_id, "html"),
        _parse_pages,
        "page_id bigint, url string, host string, shard int, blocks binary, outline string",
    )

    # All three passes below reuse the same shuffle of the parsed pages.
    def find_candidates(shard_table: pa.Table) -> pa.Table:
        return _find_candidate_runs(shard_table, run_tokens, min_percent)

    candidates_df = parsed_df.groupBy("host", "shard").applyInArrow(
        find_candidates, "host string, run bigint"
    )
    runs_df = candidates_df.distinct().join(prepare_skew_join_side(host_stats), "host")
    counts_schema = "host string, run bigint, pages bigint, shards int, holders bigint"
    template_df = (
        _apply_per_shard(
            parsed_df, runs_df, _count_candidate_runs, run_tokens, counts_schema
        )
        .groupBy("host", "run", "pages", "shards")
        .agg(F.sum("holders").alias("holders"))
        .filter(f"holders > 1 AND 100 * holders >= {min_percent} * pages")
    )
    output_schema = "page_id bigint, url string, text string, n_template_blocks int"
    return _apply_per_shard(
        parsed_df, template_df, _extract_shard_text, run_tokens, output_schema
    )
