"""Main text extraction from web pages, using a conditional random field to classify each block."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ticketrail.errors import require_columns, require_positive
from ticketrail.llm.crf import Chain, ChainModel, fit_chains
from ticketrail.llm.html_blocks import NEIGHBOUR_KINDS, Page
from ticketrail.llm.page_layouts import ARTICLE_MARK, Layout
from ticketrail.llm.rows import bounded_sample
from ticketrail.llm.words import make_text_udf, limit_arrow_batch_size, to_utf8
from ticketrail.sources.scratch import stage_to_parquet

SAMPLE_PAGES = 300
SAMPLE_BYTES = 2**25
LAYOUTS = 3000

_LONGEST_WORD = 40
_CHAIN_BLOCKS = 96
_CHAINS_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.string()),
        "kinds": pa.list_(pa.int8()),
        "labels": pa.list_(pa.bool_()),
    }
)


def train_extractor(
    pages: DataFrame,
    main_text: Column | str | None = None,
    sample_pages: int = SAMPLE_PAGES,
    sample_bytes: int = SAMPLE_BYTES,
    layouts: int = LAYOUTS,
) -> ChainModel:
    """Train the block classifier on a hash sample of at most ``sample_pages`` pages and about ``sample_bytes`` bytes.

    Labels come from ``main_text``, the ground-truth article with one block per line. If that is omitted or null,
    a page with exactly one ``<article>`` or ``<main>`` is labelled from its markup: that element's blocks are main
    text unless they are mostly links or lie in a boilerplate region (menu, advert, comments and so on). The sample is
    augmented with about ``layouts`` synthetic layouts of its words, so the model generalises to pages without such markup.
    """
    require_columns(("the pages", pages, ["html"]))
    require_positive(sample_pages=sample_pages, sample_bytes=sample_bytes)
    limit_arrow_batch_size(pages)
    ground_truth = (
        lit(None).cast("string") if main_text is None else make_valid_utf8(main_text)
    )
    html_df = pages.select(
        to_utf8("html").alias("html"), ground_truth.alias("known")
    ).where(length("html") > 0)
    # Sample from distinct hashes so that a heavily duplicated page cannot dominate the sample.
    sizes = stage_to_parquet(
        html_df.select(
            xxhash64("html").alias("page"), length("html").alias("bytes")
        ).distinct(),
        "pages",
    )
    sampled_hashes = [
        row.page
        for row in bounded_sample(
            sizes, col("bytes"), sample_pages, sample_bytes
        ).collect()
    ]
    sample = html_df.where(xxhash64("html").isin(sampled_hashes)).distinct()
    sample = sample.repartition(pages.sparkSession.sparkContext.defaultParallelism)
    label_pages = partial(
        _labelled_chains, math.ceil(layouts / max(len(sampled_hashes), 1))
    )
    chain_columns = (
        sample.mapInArrow(label_pages, from_arrow_schema(_CHAINS_SCHEMA))
        .toArrow()
        .to_pydict()
    )
    chains = [
        Chain([names.split() for names in features], *rest)
        for features, *rest in sorted(zip(*chain_columns.values()))
    ]
    return fit_chains(chains, NEIGHBOUR_KINDS)


def extract_main_text(model: ChainModel, html: Column | str = "html") -> Column:
    """Return the blocks of a full page that the model classifies as main text, in page order, joined by newlines.

    A block ends at a block-level tag or ``<br>``. Character references are decoded and whitespace is collapsed to
    single spaces. Null input and pages without main text return an empty string.
    """

    def extract_batch(pages: list[str]) -> pa.Array:
        score_cache, texts = {}, []
        for page in map(Page, pages):
            features = page.features()
            for names in {
                names
                for block_features in features
                for names in block_features
                if names not in score_cache
            }:
                score_cache[names] = model.score(names)
            scores = [
                score_cache[inherited] + score_cache[local]
                for inherited, local in features
            ]
            labels = model.decode(scores, page.neighbour_kinds())
            texts.append(
                "\n".join(
                    block.text for block, is_main in zip(page.blocks, labels) if is_main
                )
            )
        return pa.array(texts, pa.string())

    return make_text_udf(extract_batch, "string")(to_utf8(html))


def _labelled_chains(
    layouts_per_page: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        page, rng = Page(row["html"].decode(errors="replace")), Random(row["html"])
        labels = (
            _labels_by_markup(page)
            if row["known"] is None
            else _labels_by_text(page, row["known"])
        )
        words = [
            word
            for block in page.blocks
            for word in block.text.split()
            if len(word) <= _LONGEST_WORD
        ]
        examples = [
            (page, labels),
            *(
                _synthesise_layout(words or ["word"], rng)
                for _ in range(layouts_per_page)
            ),
        ]
        yield pa.RecordBatch.from_pylist(
            [chain for example in examples for chain in _split_into_chains(*example)],
            _CHAINS_SCHEMA,
        )


def _labels_by_text(page: Page, main_text: str) -> list[bool]:
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    return [block.text in lines for block in page.blocks]


def _labels_by_markup(page: Page) -> list[bool]:
    for tag in ("article", "main"):
        if sum(element.tag == tag for element in page.elements) == 1:
            labels = [
                f"in:{tag}" in inherited
                and "apart" not in inherited
                and 2 * block.link_chars <= len(block.text)
                for block, (inherited, _) in zip(page.blocks, page.features())
            ]
            return labels if any(labels) else []
    return []


def _synthesise_layout(words: Sequence[str], rng: Random) -> tuple[Page, list[bool]]:
    page = Page(Layout(words, rng).html())
    labels = [ARTICLE_MARK in block.text for block in page.blocks]
    page.blocks = [
        block._replace(text=block.text.replace(ARTICLE_MARK, ""))
        for block in page.blocks
    ]
    return page, labels


def _split_into_chains(page: Page, labels: list[bool]) -> Iterator[dict]:
    """Split a labelled page into bounded-length chains, since training takes one step per block of the longest chain."""
    features = [
        " ".join([*sorted(inherited), *local]) for inherited, local in page.features()
    ]
    columns = {"features": features, "kinds": page.neighbour_kinds(), "labels": labels}
    for start in range(0, len(labels), _CHAIN_BLOCKS):
        yield {
            name: values[start : start + _CHAIN_BLOCKS]
            for name, values in columns.items()
        }
