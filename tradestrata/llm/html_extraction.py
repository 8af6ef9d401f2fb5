"""Main text extraction from web pages by template inference (Arasu and Garcia-Molina, 2003).

A page is a sequence of tokens: elements and text blocks, each qualified by its DOM path. Tokens
with identical occurrence counts across a host's pages form an equivalence class. The host's
template consists of the classes that are frequent, contain markup, and are consistently ordered and
nested. The rest of a page fills the template's slots, and the slot with most of that text is the
article.

Occurrence vectors are compared by a fingerprint that is aggregated map-side, so no task collects
all pages of a host, and only tokens are shuffled.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    count,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    trim,
    when,
    xxhash64,
)

from tradestrata.llm.columns import valid_utf8_text
from tradestrata.llm.html_page import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    ROOT_TOKEN,
    TextBlock,
    Element,
    parse_page,
)
from tradestrata.operators.skew import join_lookup
from tradestrata.sources.scratch import stage

_TEXT, _MARKUP, _CONTAINER, _ARTICLE = range(4)
_NO_PARENT = -1
_NODE_FIELDS = ("token", "parent", "kind", "most", "chars")
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]+)"
# Share of the text that an article, or else the innermost container, needs to be the main slot.
_ARTICLE_SHARE, _CONTAINER_SHARE = 0.2, 0.7


@dataclass(slots=True)
class _Node:
    """A token with its maximum count per page (``most``) and subtree content length (``chars``)."""

    token: int
    parent: int
    kind: int
    most: int = 0
    chars: int = 0


def infer_templates(
    pages_df: DataFrame,
    min_share: float = 0.3,
    min_pages: int = 2,
    min_text_pages: int = 6,
) -> DataFrame:
    """Return the ``main_slot`` and ``fixed_texts`` tokens of each ``host`` that has a template.

    An equivalence class is frequent if it appears on at least ``min_share`` of the host's distinct
    pages and on at least ``min_pages`` pages. Text tokens require ``min_text_pages``, since a few
    articles may share a line by chance. ``min_share`` also limits each host to a few pages' worth
    of frequent tokens.
    """
    html = valid_utf8_text("html")
    valid_pages_df = pages_df.filter(_extract_host().isNotNull() & (col("html") != ""))
    page_hash = xxhash64(html).alias("page")
    nodes = _extract_outlines(html).alias("nodes")
    outlines_df = stage(
        valid_pages_df.select(_extract_host(), page_hash, nodes).dropDuplicates(
            ["host", "page"]
        )
    )

    occurrences_df = outlines_df.select("host", "page", inline("nodes"))
    token_stats_df = occurrences_df.groupBy("host", "token", "parent", "kind").agg(
        count("*").alias("support"),
        bit_xor(xxhash64("page", "most")).alias("vector"),
        F.max("most").alias("most"),
        F.sum("chars").alias("chars"),
    )
    min_support = when(col("kind") == _TEXT, min_text_pages).otherwise(min_pages)
    repeated_df = token_stats_df.filter(col("support") >= min_support)
    with_page_count_df = join_lookup(
        repeated_df, outlines_df.groupBy("host").count(), ["host"]
    )
    frequent_df = with_page_count_df.filter(col("support") >= min_share * col("count"))

    class_window = Window.partitionBy("host", "vector")
    is_class = (count("*").over(class_window) > 1) & (
        F.max("kind").over(class_window) > _TEXT
    )
    class_tokens_df = stage(
        frequent_df.withColumn("is_class", is_class).filter("is_class")
    )

    sibling_keys = ["host", "vector", "parent"]
    valid_tokens_df = class_tokens_df.join(
        _find_inconsistently_ordered_siblings(
            class_tokens_df, outlines_df, sibling_keys
        ),
        sibling_keys,
        "left_anti",
    )
    host_nodes_df = valid_tokens_df.groupBy("host").agg(
        collect_list(struct(*_NODE_FIELDS)).alias("nodes")
    )
    return host_nodes_df.select(
        "host", _build_template_column(col("nodes")).alias("own")
    ).select("host", "own.*")


def extract_main_text(
    pages_df: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Return the ``page_id``, ``url`` and extracted article ``text`` of each row.

    The text consists of the main slot's blocks in document order, one per line, excluding fixed
    template text, boilerplate and link-only lists. Character references are decoded and whitespace
    is collapsed. Templates are inferred from the input unless provided. If a page has no template
    or does not match its host's layout, its main slot is inferred from that page alone.

    Pages are parsed in full regardless of length or depth. Null or empty HTML produces an empty
    string, and a null URL has no host. Duplicate rows count once towards a template but are
    preserved in the output, as are null ids. Other columns are ignored, and empty input produces an
    empty result.
    """

    @arrow_udf("string")
    def extract_texts(
        htmls: pa.Array, slots: pa.Array, fixed_texts: pa.Array
    ) -> pa.Array:
        rows = zip(htmls, slots, fixed_texts, strict=True)
        return pa.array(
            (_extract_page_text(*(cell.as_py() for cell in row)) for row in rows),
            pa.string(),
        )

    templates_df = infer_templates(pages_df) if templates_df is None else templates_df
    with_host_df = pages_df.select(
        "page_id", "url", valid_utf8_text("html").alias("html"), _extract_host()
    )
    text = extract_texts("html", "main_slot", "fixed_texts").alias("text")
    return join_lookup(with_host_df, templates_df, ["host"], "left").select(
        "page_id", "url", text
    )


def _extract_host() -> Column:
    return nullif(regexp_extract(lower(trim("url")), _HOST_PATTERN, 1), lit("")).alias(
        "host"
    )


def _extract_outlines(html: Column) -> Column:
    node_type = pa.struct(dict.fromkeys(_NODE_FIELDS, pa.int64()))

    def parse_outline(page: pa.Scalar) -> list[tuple]:
        nodes = _build_outline(*parse_page(page.as_py()))
        return [
            (node.token, node.parent, node.kind, node.most, node.chars)
            for node in nodes
        ]

    @arrow_udf(f"array<struct<{', '.join(f'{name}:long' for name in _NODE_FIELDS)}>>")
    def parse_outlines(pages: pa.Array) -> pa.Array:
        return pa.array(map(parse_outline, pages), pa.list_(node_type))

    return parse_outlines(html)


def _find_inconsistently_ordered_siblings(
    class_tokens_df: DataFrame, outlines_df: DataFrame, sibling_keys: list[str]
) -> DataFrame:
    """Find groups of sibling tokens in an equivalence class whose order varies between pages."""
    groups_df = class_tokens_df.groupBy(*sibling_keys).agg(
        collect_list("token").alias("members")
    )
    sequences_df = outlines_df.select("host", col("nodes.token").alias("tokens"))
    joined_df = join_lookup(
        sequences_df, groups_df.filter(size("members") > 1), ["host"]
    )
    ordered_members = array_intersect("tokens", "members")
    order_hashes_df = joined_df.withColumn(
        "order", when(size(ordered_members) > 0, xxhash64(ordered_members))
    )
    flagged_df = order_hashes_df.groupBy(*sibling_keys).agg(
        (F.min("order") != F.max("order")).alias("varies")
    )
    return flagged_df.filter("varies")


def _build_template_column(nodes: Column) -> Column:
    template_type = pa.struct(
        {"main_slot": pa.int64(), "fixed_texts": pa.list_(pa.int64())}
    )

    @arrow_udf("struct<main_slot:long, fixed_texts:array<long>>")
    def build_templates(node_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_template(_Node(**n) for n in host_nodes.as_py())
                for host_nodes in node_lists
            ],
            template_type,
        )

    return build_templates(nodes)


def _build_template(nodes: Iterable[_Node]) -> tuple[int, list[int]]:
    """Return the main slot and fixed text tokens, using only nodes reachable from the root."""
    children = _group_by_parent(nodes)
    template = list(children[_NO_PARENT])
    for node in template:
        template += children[node.token]
    fixed_chars = defaultdict(int)
    for node in reversed(template):
        fixed_chars[node.parent] += (
            node.chars if node.kind == _TEXT else fixed_chars[node.token]
        )
        node.chars -= fixed_chars[node.token]
    # If no text varies, the pages are duplicates of one article, so don't treat it as fixed text.
    has_variable_text = bool(template) and template[0].chars > 0
    return _find_main_slot(template), sorted(
        n.token for n in template if n.kind == _TEXT and has_variable_text
    )


def _group_by_parent(nodes: Iterable[_Node]) -> dict[int, list[_Node]]:
    children = defaultdict(list)
    for node in nodes:
        children[node.parent].append(node)
    return children


def _find_main_slot(nodes: list[_Node]) -> int:
    """Return the token of the element containing the article. The first node must be the root."""

    def find_largest(
        candidates: Iterable[_Node], char_threshold: float
    ) -> _Node | None:
        eligible = (
            node
            for node in candidates
            if node.most == 1 and node.chars > char_threshold
        )
        return max(eligible, key=lambda node: (node.chars, node.token), default=None)

    if not nodes:
        return ROOT_TOKEN
    slot = nodes[0]
    children = _group_by_parent(node for node in nodes if node.kind >= _CONTAINER)
    if article := find_largest(
        (n for n in nodes if n.kind == _ARTICLE), _ARTICLE_SHARE * slot.chars
    ):
        return article.token
    while child := find_largest(children[slot.token], _CONTAINER_SHARE * slot.chars):
        slot = child
    return slot.token


def _build_outline(elements: list[Element], blocks: list[TextBlock]) -> list[_Node]:
    """Count a page's tokens, returning element nodes in first-occurrence order, then text nodes."""
    nodes = {ROOT_TOKEN: _Node(ROOT_TOKEN, _NO_PARENT, _CONTAINER, most=1)}
    for element in elements[1:]:
        if element.token not in nodes:
            kind = _CONTAINER if element.tag in CONTAINER_TAGS else _MARKUP
            kind = _ARTICLE if element.tag == "article" else kind
            nodes[element.token] = _Node(element.token, element.parent.token, kind)
        nodes[element.token].most += 1
    for block in blocks:
        node = nodes.setdefault(
            block.token, _Node(block.token, block.element.token, _TEXT)
        )
        node.most += 1
        node.chars += len(block.text) if _is_content(block) else 0
    for node in reversed(nodes.values()):
        if node.parent != _NO_PARENT:
            nodes[node.parent].chars += node.chars
    return list(nodes.values())


def _is_content(block: TextBlock) -> bool:
    is_prose = block.element.tag == "p" or block.element.tag in HEADING_TAGS
    return not block.element.is_furniture and (is_prose or not block.is_link)


def _extract_page_text(
    html: str, slot: int | None, fixed_texts: Collection[int] | None
) -> str:
    elements, blocks = parse_page(html)
    fixed_tokens = set(fixed_texts or ())
    blocks = [
        block
        for block in blocks
        if _is_content(block) and block.token not in fixed_tokens
    ]
    indices = (
        []
        if slot in (None, ROOT_TOKEN)
        else _get_slot_block_indices(elements, blocks, slot)
    )
    indices = indices or _get_slot_block_indices(
        elements, blocks, _find_main_slot(_build_outline(elements, blocks))
    )
    return "\n".join(blocks[i].text for i in indices)


def _get_slot_block_indices(
    elements: list[Element], blocks: list[TextBlock], slot: int
) -> list[int]:
    """Return a slot's block indices, prepending the nearest preceding ``h1`` if it has none."""
    slot_tokens = {slot}
    slot_tokens.update(
        element.token for element in elements[1:] if element.parent.token in slot_tokens
    )
    indices = [
        i for i, block in enumerate(blocks) if block.element.token in slot_tokens
    ]
    title_indices = [i for i, block in enumerate(blocks) if block.element.tag == "h1"]
    if not indices or set(title_indices) & set(indices):
        return indices
    return [i for i in title_indices if i < indices[0]][-1:] + indices
