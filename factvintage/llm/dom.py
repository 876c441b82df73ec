"""Parsing of HTML into block-level DOM trees, and their alignment by simple tree matching."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction. All other tags are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_FLOW_CONTENT_TAGS = frozenset(
    "blockquote dd dl dt figure h2 h3 h4 h5 h6 li ol p pre section ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CLOSED_BY_START_OF = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer menu nav navbar navigation newsletter
    notice popup promo related replies reply share sidebar sponsor sponsored subscribe""".split()
)
# Classes with these prefixes describe page state, e.g. "has-sidebar".
_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_WORD = re.compile("[a-z]+")
_NUMBER = re.compile("[0-9]+")
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")
_MAX_DEPTH = 128
_LIST_LENGTH = 8


@dataclass(eq=False, slots=True)
class Node:
    """A block element or a collapsed list of them. ``blocks`` indexes its direct text blocks."""

    tag: str
    names: tuple[str, ...] = ()
    children: list[Node] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    sample: str = ""
    link_chars: int = 0
    holds_headline: bool = False

    def is_furniture(self, in_content: bool) -> bool:
        """Check whether the markup indicates boilerplate, such as a menu, advert or comment."""
        if self.tag in _BOILERPLATE_TAGS:
            return self.tag != "header" or not in_content
        if self.holds_headline or self.tag == "body":
            return False
        return self.tag == "form" or bool(
            _BOILERPLATE_WORDS & {*_WORD.findall(" ".join(self.names))}
        )

    def outline(self) -> list:
        """Serialize the fields needed for tree matching to a JSON-compatible list."""
        return [
            self.tag,
            self.names,
            self.sample,
            [child.outline() for child in self.children],
        ]

    @classmethod
    def from_outline(cls, outline: list) -> Node:
        """Deserialize a tree from the output of ``outline``."""
        tag, names, sample, children = outline
        return cls(
            tag, tuple(names), list(map(cls.from_outline, children)), sample=sample
        )


def parse_html(html: str) -> tuple[Node, list[str]]:
    """Return the DOM tree with lists collapsed, and the visible text blocks in document order."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REF.sub("�", html))
    builder.close()
    builder.end_block()
    _collapse_lists(builder.root, in_list=False)
    return builder.root, builder.texts


def match_trees(left: Node, right: Node) -> tuple[int, dict[int, tuple[int, dict]]]:
    """Find the maximum-weight mapping between two trees that preserves depth and sibling order.

    Uses simple tree matching (Yang, 1991). Returns the weight and, for each matched child of
    ``left``, the index of its match in ``right`` and the mapping of their children. Nodes match
    if their tags are equal and their names overlap or are both empty. A pair gets extra weight
    for having names and for starting with the same text.
    """
    if left.tag != right.tag or (
        left.names != right.names and not {*left.names} & {*right.names}
    ):
        return 0, {}
    # row[j] is the best weight and linked list of pairs for the left children processed so far
    # against the first j right children.
    row = [(0, None)] * (len(right.children) + 1)
    for i, left_child in enumerate(left.children):
        prev_row, row = row, [(0, None)]
        for j, right_child in enumerate(right.children):
            weight, child_mapping = match_trees(left_child, right_child)
            best_skip = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
            match_weight = prev_row[j][0] + weight
            row.append(
                (match_weight, (i, j, child_mapping, prev_row[j][1]))
                if match_weight > best_skip[0]
                else best_skip
            )
    (weight, pairs), mapping = row[-1], {}
    while pairs:
        i, j, child_mapping, pairs = pairs
        mapping[i] = j, child_mapping
    return (
        weight
        + 1
        + bool(left.names)
        + bool(left.sample and left.sample == right.sample),
        mapping,
    )


def _collapse_lists(node: Node, in_list: bool) -> None:
    """Merge sibling list items so that the tree structure does not depend on page length."""
    signature_counts = Counter((child.tag, child.names) for child in node.children)
    merged_children, first_by_signature = [], {}
    for child in node.children:
        signature = child.tag, child.names
        is_list_item = (
            in_list
            or child.tag in _FLOW_CONTENT_TAGS
            or signature_counts[signature] > _LIST_LENGTH
        )
        merge_target = (
            first_by_signature.setdefault(signature, child) if is_list_item else child
        )
        if merge_target is child:
            merged_children.append(child)
        else:
            merge_target.children += child.children
            merge_target.blocks += child.blocks
            merge_target.link_chars += child.link_chars
            merge_target.holds_headline |= child.holds_headline
    node.children = merged_children
    for child in filter(lambda child: child.children, merged_children):
        signature = child.tag, child.names
        _collapse_lists(
            child,
            in_list=signature in first_by_signature and signature_counts[signature] > 1,
        )


class _TreeBuilder(HTMLParser):
    """DOM tree builder that tolerates unclosed and unmatched tags.

    Text nested deeper than ``_MAX_DEPTH`` is attached to the deepest open element.
    """

    def __init__(self):
        super().__init__()
        self.root, self.texts = Node("html"), []
        self._open = [self.root]
        self._run = []
        self._invisible = []
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INVISIBLE_TAGS:
            self._invisible.append(tag)
        elif self._invisible:
            return
        elif tag in _BLOCK_TAGS:
            self._start_element(tag, attrs)
        elif tag in ("br", "hr"):
            self._run.append(" ")
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._invisible:
            while self._invisible.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif not self._invisible and any(node.tag == tag for node in self._open[:0:-1]):
            self.end_block()
            while self._open.pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._invisible:
            self._run.append(data)
            if self._in_link:
                self._open[-1].link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text as a block of the innermost open element."""
        if text := " ".join("".join(self._run).split()):
            node = self._open[-1]
            node.blocks.append(len(self.texts))
            node.sample = node.sample or text[:40]
            self.texts.append(text)
            self._in_link = False
        self._run.clear()

    def _start_element(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_block()
        while self._open[-1].tag == "p" or self._open[
            -1
        ].tag in _CLOSED_BY_START_OF.get(tag, ()):
            self._open.pop()
        if len(self._open) >= _MAX_DEPTH:
            return
        attr_text = " ".join(
            value or "" for name, value in attrs if name in ("class", "id", "role")
        )
        names = sorted(_NUMBER.sub("", attr_text.lower()).split())
        node = Node(
            tag, tuple(name for name in names if not name.startswith(_STATE_PREFIXES))
        )
        self._open[-1].children.append(node)
        self._open.append(node)
        if tag in ("h1", "main"):
            for ancestor in self._open:
                ancestor.holds_headline = True
