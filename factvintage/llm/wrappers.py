"""Main text extraction from web pages by wrapper induction.

Each page is aligned with one seed page of its host, which assigns each DOM node a *slot*. Text
blocks from all pages are then counted by slot. Slots with repeated text are classified as template.
Slots with varying text are content if they lie in the region containing most of the varying text
and its headline. Links and elements marked up as menus, adverts or comments are treated as
boilerplate even if they vary. This also handles single-page hosts, where no text can repeat.
"""

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    first,
    flatten,
    get,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from factvintage.llm import dom
from factvintage.llm.batches import slice_by_bytes
from factvintage.llm.tables import join_with_skew_handling, let, materialize
from factvintage.llm.urls import extract_host_and_path
from factvintage.operators.joins import fits_broadcast, lookup_join

_SLOT_TYPE = pa.struct(
    {
        "slot": "int64",
        "regions": pa.list_(pa.int64()),
        "is_furniture": "bool",
        "in_content": "bool",
        "in_article": "bool",
        "heading": "int32",
        "chars": "int64",
        "link_chars": "int64",
        "is_new": "bool",
    }
)
_BLOCK_TYPE = pa.struct(
    {"slot": "int64", "digest": "int64", "chars": "int32", "is_new": "bool"}
)
_ALIGNED_TYPE = pa.struct(
    {
        "edition": "int64",
        "layout": "int64",
        "slots": pa.list_(_SLOT_TYPE),
        "blocks": pa.list_(_BLOCK_TYPE),
        "texts": pa.list_(pa.string()),
    }
)
_CONTAINERS = frozenset("article body center div form html main td".split())
_HEADLINE_LEVELS = {"h1": 1, "h2": 2}

_MIN_VARYING_SHARE = 0.2
_MAX_LINK_SHARE = 0.6
_FIXED_TEXT_SHARE = 0.8
_REGION_SHARE = 0.6
_MIN_EVIDENCE_PAGES = 5


class Slot(NamedTuple):
    """An aligned DOM node. ``regions`` holds its containers' slot IDs, outermost first."""

    slot: int
    regions: tuple[int, ...] = ()
    is_furniture: bool = False
    in_content: bool = False
    in_article: bool = False
    heading: int | None = None
    chars: int = 0
    link_chars: int = 0
    is_new: bool = True


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` (content blocks in order, space-separated).

    Character references are decoded and whitespace is collapsed. Null or empty ``html`` yields
    empty text. Pages without a valid URL are grouped under one host. Duplicate pages are counted
    once, so a repeated article is not misclassified as template.
    """
    aligned = align_pages(pages)
    slots = classify_slots(aligned)
    wrappers = materialize(induce_wrappers(aligned, slots))
    if fits_broadcast(wrappers):
        joined = aligned.join(broadcast(wrappers), "layout")
    else:
        joined = join_with_skew_handling(aligned, wrappers, ["layout"])
    return joined.select("page_id", "url", _apply_wrapper().alias("text"))


def align_pages(pages: DataFrame) -> DataFrame:
    """Parse each page and align it with its host's seed page, the one with the smallest hash.

    Returns each page's ``slots``, ``blocks`` and ``texts``. Duplicate pages share an ``edition``,
    and pages of a host with the same non-boilerplate slots share a ``layout``.
    """
    html = coalesce("html", lit("")).alias("html")
    pages = pages.select("page_id", "url", extract_host_and_path("url")[0], html)
    seeds = pages.groupBy("host").agg(
        min_by("html", struct(col("html") == "", xxhash64("html"))).alias("html")
    )
    outlines = materialize(
        seeds.select(
            "host", arrow_udf(_serialize_outlines, "string")("html").alias("seed")
        )
    )
    pages_with_seed = lookup_join(pages, outlines, ["host"], ["page_id", "url"])
    schema = StructType(
        [*pages.drop("html").schema, *from_arrow_schema(pa.schema(_ALIGNED_TYPE))]
    )
    return materialize(pages_with_seed.mapInArrow(_align_batches, schema))


def classify_slots(aligned: DataFrame) -> DataFrame:
    """Return one row per ``slot`` with its ``is_template`` flag and ``fixed`` text digests.

    A slot is classified using only the distinct pages that contain it, regardless of host size.
    ``fixed`` identifies text that appears on nearly all those pages in an otherwise varying slot.
    """
    page = F.min(struct("slots", "blocks")).alias("page")
    distinct_pages = materialize(
        aligned.groupBy("host", "edition").agg(page).select("host", "page.*")
    )
    blocks = distinct_pages.select(inline("blocks")).where("is_new")
    text_counts = materialize(
        blocks.groupBy("slot", "digest", "chars").agg(count("*").alias("seen"))
    )
    slots = materialize(_compute_slot_statistics(distinct_pages, text_counts))

    frequent_texts = text_counts.where(
        col("seen") >= _MIN_EVIDENCE_PAGES
    ).withColumnRenamed("chars", "length")
    slot_sizes = slots.select("slot", "pages", "chars", col("values").alias("n_rows"))
    is_minority = 2 * F.sum(col("length") * col("seen")) < F.max("chars")
    fixed_texts = (
        join_with_skew_handling(frequent_texts, slot_sizes, ["slot"])
        .where(col("seen") >= _FIXED_TEXT_SHARE * col("pages"))
        .groupBy("slot")
        .agg(when(is_minority, collect_list("digest")).alias("fixed"))
    )

    is_repeated = col("unique_chars") < _MIN_VARYING_SHARE * col("distinct_chars")
    # Inside an <article>, repeated text is more likely content shared by two pages than template.
    is_notice = (col("pages") >= _MIN_EVIDENCE_PAGES) & col("heading").isNull()
    is_notice &= 2 * col("chars") < col("article_chars")
    is_link_heavy = col("link_chars") > _MAX_LINK_SHARE * col("chars")
    is_link_heavy &= ~col("heading").eqNullSafe(1)
    is_template = (is_repeated | is_link_heavy) & (~col("in_article") | is_notice)
    return materialize(
        slots.withColumn("is_template", is_template).join(fixed_texts, "slot", "left")
    )


def induce_wrappers(aligned: DataFrame, slots: DataFrame) -> DataFrame:
    """Build one wrapper per ``layout``: main ``regions``, ``template`` slots and ``fixed`` texts.

    The regions are those of the host. A wrapper lists only the slots of its own layout, so its
    size does not grow with the size of the host.
    """
    candidate_slots = array_distinct(
        F.filter("slots", lambda s: ~s.is_furniture)["slot"]
    )
    layouts = materialize(
        aligned.groupBy("host", "layout").agg(
            count("*").alias("layout_pages"), first(candidate_slots).alias("slots")
        )
    )
    layout_slots = layouts.select(
        "host", "layout", "layout_pages", explode_outer("slots").alias("slot")
    )
    slot_labels = slots.select(
        "slot", "is_template", "fixed", col("pages").alias("n_rows")
    )
    layout_templates = materialize(
        join_with_skew_handling(layout_slots, slot_labels, ["slot"], "left")
        .groupBy("host", "layout", "layout_pages")
        .agg(
            collect_list(when(col("is_template"), col("slot"))).alias("template"),
            flatten(collect_list("fixed")).alias("fixed"),
        )
    )
    return join_with_skew_handling(
        layout_templates, _find_main_regions(slots, layouts), ["host"]
    ).select(
        "layout", "regions", "template", "fixed", col("layout_pages").alias("n_rows")
    )


def _compute_slot_statistics(
    distinct_pages: DataFrame, text_counts: DataFrame
) -> DataFrame:
    """Aggregate text statistics by slot. ``article_chars`` totals the article text on its pages."""
    text_stats = text_counts.groupBy("slot").agg(
        count("*").alias("values"),
        F.sum("chars").alias("distinct_chars"),
        F.sum(when(col("seen") == 1, col("chars")).otherwise(0)).alias("unique_chars"),
    )
    article_slots = F.filter("slots", lambda s: s.in_article & ~s.is_furniture)
    article_chars = aggregate(
        article_slots, lit(0).cast("long"), lambda total, s: total + s.chars
    )
    slots = (
        distinct_pages.withColumn("article_chars", article_chars)
        .select("host", "article_chars", inline("slots"))
        .groupBy("host", "slot")
        .agg(
            count_if("is_new").alias("pages"),
            F.sum(when(col("is_new"), col("article_chars"))).alias("article_chars"),
            bool_and("is_furniture").alias("is_furniture"),
            *(F.max(name).alias(name) for name in ("regions", "in_article", "heading")),
            *(F.sum(name).alias(name) for name in ("chars", "link_chars")),
        )
    )
    return slots.join(text_stats, "slot")


def _find_main_regions(slots: DataFrame, layouts: DataFrame) -> DataFrame:
    """Find each host's main ``regions``, ordered innermost first.

    A main region contains most of the host's varying text and its dominant heading level.
    """

    def level_if_dominant(level: int) -> Column:
        pages_with_heading = F.sum(when(col("heading") == level, col("pages")))
        return when(2 * pages_with_heading > F.max("pages"), level)

    content_slots = slots.where("NOT is_template AND NOT is_furniture")
    dominant_level = least(*map(level_if_dominant, _HEADLINE_LEVELS.values())).alias(
        "usual"
    )
    containers = materialize(
        content_slots.select("*", posexplode("regions").alias("depth", "region"))
        .groupBy("host", "depth", "region")
        .agg(
            F.sum("unique_chars").alias("weight"),
            F.min("heading").alias("heading"),
            dominant_level,
        )
    )
    n_rows = count("*").alias("n_rows")
    level = min_by("usual", "depth").alias("level")
    host_stats = materialize(
        containers.groupBy("host").agg(n_rows, level, F.max("weight").alias("most"))
    )
    innermost_first = sort_array(
        collect_list(struct("depth", "region", "heading")), asc=False
    )
    regions = (
        join_with_skew_handling(containers, host_stats, ["host"])
        .where(col("weight") > _REGION_SHARE * col("most"))
        .where("level IS NULL OR heading <= level")
        .groupBy("host")
        .agg(innermost_first.alias("regions"))
    )
    return materialize(
        layouts.groupBy("host").agg(n_rows).join(regions, "host", "left")
    )


def _apply_wrapper() -> Column:
    """Extract each page's text from its innermost main region that contains its headline.

    The region is chosen per page, so an atypical headline widens it for that page only.
    """

    def not_in_array(array_column: str, value: Column) -> Column:
        return ~coalesce(array_contains(array_column, value), lit(False))

    def select_main_slots(varying_slots: Column) -> Column:
        def filter_to_region(region: Column) -> Column:
            return F.filter(
                varying_slots,
                lambda s: region.isNull() | array_contains(s.regions, region),
            )

        level = array_min(varying_slots["heading"])
        headline_regions = F.filter(
            "regions", lambda r: level.isNull() | (r.heading <= level)
        )["region"]
        innermost = get(
            array_intersect(headline_regions, flatten(varying_slots["regions"])), 0
        )
        return let(innermost, filter_to_region)["slot"]

    def build_text(content_slots: Column) -> Column:
        def is_content_block(_: Column, index: Column) -> Column:
            block = col("blocks")[index]
            return array_contains(content_slots, block["slot"]) & not_in_array(
                "fixed", block["digest"]
            )

        return array_join(F.filter("texts", is_content_block), " ")

    varying_slots = F.filter(
        "slots", lambda s: ~s.is_furniture & not_in_array("template", s.slot)
    )
    return let(let(varying_slots, select_main_slots), build_text)


def _serialize_outlines(htmls: pa.Array) -> pa.Array:
    trees = (dom.parse_html(html.as_py())[0] for html in htmls)
    return pa.array([json.dumps(tree.outline()) for tree in trees], pa.string())


def _align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    @lru_cache(256)
    def load_seed_tree(outline: str) -> dom.Node:
        return dom.Node.from_outline(json.loads(outline))

    for batch in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["html"])
    ):
        pages = zip(*(batch[name].to_pylist() for name in ("host", "html", "seed")))
        aligned = pa.array(
            [
                _align_page(host, html, load_seed_tree(seed))
                for host, html, seed in pages
            ],
            _ALIGNED_TYPE,
        )
        passthrough = batch.select(["page_id", "url", "host"])
        names = passthrough.column_names + _ALIGNED_TYPE.names
        yield pa.record_batch(passthrough.columns + aligned.flatten(), names=names)


def _align_page(host: str, html: str, seed: dom.Node) -> tuple:
    """Assign a slot to each node of a page by matching it against the seed tree.

    A matched node uses the seed node's slot. An unmatched one derives it from its label and parent.
    """
    root, texts = dom.parse_html(html)
    slots = []
    blocks = [None] * len(texts)
    content_indices = []
    seen_digests = set()
    seen_slots = set()

    def visit(
        node: dom.Node, node_key: object, child_matches: dict, parent: Slot
    ) -> None:
        slot_id = _digest(f"{parent.slot} {node_key}")
        is_region = node.tag in _CONTAINERS and node.children and not parent.in_article
        slot = Slot(
            slot_id,
            (*parent.regions, slot_id) if is_region else parent.regions,
            parent.is_furniture or node.is_furniture(parent.in_content),
            parent.in_content or node.tag in ("article", "main"),
            parent.in_article or node.tag == "article",
            _HEADLINE_LEVELS.get(node.tag),
            sum(len(texts[index]) for index in node.blocks),
            node.link_chars,
            slot_id not in seen_slots,
        )
        if node.blocks:
            slots.append(slot)
            seen_slots.add(slot_id)
            content_indices.extend(() if slot.is_furniture else node.blocks)
        for index in node.blocks:
            digest = _digest(texts[index]) ^ slot_id
            blocks[index] = (
                slot_id,
                digest,
                len(texts[index]),
                digest not in seen_digests,
            )
            seen_digests.add(digest)
        for child_index, child in enumerate(node.children):
            visit(
                child,
                *child_matches.get(child_index, ((child.tag, child.names), {})),
                slot,
            )

    visit(root, host, dom.match_trees(root, seed)[1], Slot(0))
    content_hash = _digest("\n".join(texts[index] for index in sorted(content_indices)))
    layout_hash = _digest(
        f"{host} {sorted({slot.slot for slot in slots if not slot.is_furniture})}"
    )
    return content_hash, layout_hash, slots, blocks, texts


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
