"""Extract the main text of web pages with the line-block distribution algorithm.

Stripping the markup leaves one line per text block, and empty lines at layout boundaries and in
place of menus. Text lengths are summed over a sliding window of lines. The sum rises sharply at the
start of an article and drops at its end, and the text between those points is kept.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, make_valid_utf8

from feedlens.llm.corpus import annotate

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s>])
            (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SELF_CLOSING = re.compile(r"""[\s"']?/""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML tags grouped by their role in the page layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_CONTAINER_TAGS = frozenset(
    "html body main article section div header footer nav aside form".split()
)
_BLOCK_TAGS = _PROSE_TAGS.union(
    _CONTAINER_TAGS,
    "br hr ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption".split(),
    "address center details summary fieldset menu dialog".split(),
)
_NAME_EXEMPT_TAGS = frozenset("html body h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select svg template".split()
)

# ARIA roles, and words in classes and ids, that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """navigation banner contentinfo complementary search dialog alertdialog alert
    nav navbar menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead
    footer sidebar widget related recommended share sharing social
    cookie cookies consent gdpr notice popup modal newsletter subscribe signup login
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    comment comments reply replies""".split()
)
# Prefixes of classes that describe a state or a layout, such as "has-sidebar".
_MODIFIER_WORDS = frozenset("has with without no is tag category".split())
_LAYOUT_WORDS = frozenset("content layout page".split())


class _Element(NamedTuple):
    """An open HTML element and the properties that its content inherits."""

    tag: str
    is_furniture: bool = False
    is_link: bool = False
    is_prose: bool = False
    rank: int = 0


class _Line(NamedTuple):
    """A line of text. ``rank`` is 2 in an article, 1 elsewhere in the main region, otherwise 0."""

    text: str = ""
    rank: int = 0


def _extract_semantic_names(labels: str) -> set[str]:
    """Return the words in classes, ids and roles, skipping state and layout labels."""
    names = set()
    for label in labels.split():
        parts = [part.lower() for part in _NAME_PART.findall(label)]
        is_layout = "sidebar" in parts and not _LAYOUT_WORDS.isdisjoint(parts[:1])
        if parts and parts[0] not in _MODIFIER_WORDS and not is_layout:
            names.update(parts)
    return names


def _open_element(
    tag: str, raw_attrs: str, parent: _Element, trust_names: bool
) -> _Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    is_main = tag == "main" or attrs.get("role") == "main"
    names = set()
    # Avoid false positives: highlighted code has "comment" spans, and heading ids echo their text.
    if (
        attrs
        and trust_names
        and tag not in _NAME_EXEMPT_TAGS
        and parent.tag not in ("pre", "code")
    ):
        names = _extract_semantic_names(
            " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        )
    is_boilerplate = (
        parent.is_furniture
        or (tag in _BOILERPLATE_TAGS and (trust_names or tag != "form"))
        or not names.isdisjoint(_BOILERPLATE_NAMES)
        # Keep headers inside an article or main region, since they contain the title.
        or (not parent.rank and (tag == "header" or "header" in names))
    )
    is_hidden = "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))
    return _Element(
        tag,
        is_hidden or (is_boilerplate and not is_main),
        parent.is_link or (tag == "a" and "href" in attrs),
        tag in _PROSE_TAGS if tag in _BLOCK_TAGS else parent.is_prose,
        max(parent.rank, 2 if tag == "article" else int(is_main)),
    )


def _iter_fragments(
    html: str, trust_names: bool
) -> Iterator[tuple[str | int, _Element]]:
    """Yield (text, element) pairs, or (empty line count, element) at block boundaries."""
    stack = [_Element("")]
    open_tags = Counter()
    position = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            yield html[position : markup.start()], stack[-1]
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        previous = stack[-1]
        if markup["slash"]:
            while open_tags[tag]:
                closed_tag = stack.pop().tag
                open_tags[closed_tag] -= 1
                if closed_tag == tag:
                    break
        elif (
            tag
            and tag not in _VOID_TAGS
            and not _SELF_CLOSING.fullmatch(markup["attributes"][-2:])
        ):
            # End tags are optional for paragraphs and list items.
            if (
                previous.tag == "p"
                and tag in _BLOCK_TAGS
                or previous.tag == tag == "li"
            ):
                open_tags[stack.pop().tag] -= 1
            stack.append(
                _open_element(tag, markup["attributes"], stack[-1], trust_names)
            )
            open_tags[tag] += 1
        if tag in _BLOCK_TAGS and not (
            previous.is_furniture and stack[-1].is_furniture
        ):
            yield int(
                tag in _CONTAINER_TAGS and not (previous.rank and stack[-1].rank)
            ), stack[-1]
    yield html[position:], stack[-1]
    yield 0, stack[-1]


def _lines(html: str, trust_names: bool) -> list[_Line]:
    """Split a page into text lines, dropping markup, boilerplate and navigation-only blocks."""
    lines, block = [], []
    for fragment, element in _iter_fragments(html, trust_names):
        if isinstance(fragment, str):
            if not element.is_furniture:
                block.append((unescape(fragment), element))
            continue
        if text := " ".join("".join(chunk for chunk, _ in block).split()):
            content = (
                chunk
                for chunk, parent in block
                if parent.is_prose or not parent.is_link
            )
            has_link = any(parent.is_link for _, parent in block)
            if not has_link or any(
                char.isalnum() for chunk in content for char in chunk
            ):
                lines.append(_Line(text, block[0][1].rank))
            elif not block[0][1].rank:
                lines.append(_Line())
        block = []
        lines += [_Line()] * fragment
    return lines


def html_to_main_text(html: str | None, window: int = 4, threshold: int = 120) -> str:
    """Return the text-dense regions of a page, in page order and joined by newlines.

    A line block is ``window`` consecutive lines. A run of non-empty line blocks is kept if any of
    them reaches ``threshold`` characters, or the page's maximum if that is lower. If the page marks
    an article or main region with at least 10% of its text, lines outside it count as empty.
    """
    html = _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html or "")
    # Some sites wrap the whole page in a form, or in an element with a boilerplate name.
    lines = _lines(html, trust_names=True)
    if not any(line.text for line in lines):
        lines = [
            line if line.rank else _Line() for line in _lines(html, trust_names=False)
        ]

    char_counts = [
        sum(len(line.text) for line in lines if line.rank >= rank) for rank in range(3)
    ]
    min_rank = max(
        rank for rank in range(3) if 10 * char_counts[rank] >= char_counts[0]
    )
    line_lengths = [len(line.text) if line.rank >= min_rank else 0 for line in lines]
    block_lengths = [
        sum(line_lengths[start : start + window]) for start in range(len(lines))
    ]
    threshold = min(threshold, max(block_lengths, default=0))

    main_lines = []
    for _, run in groupby(range(len(lines)), lambda i: block_lengths[i] > 0):
        run = list(run)
        if max(block_lengths[i] for i in run) >= threshold:
            main_lines += [lines[i].text for i in run if line_lengths[i]]
    return "\n".join(main_lines)


def extract_main_text(
    pages: DataFrame,
    window: int = 4,
    threshold: int = 120,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Apply :func:`html_to_main_text` to each row's full ``html``, adding ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, and whitespace within a block is collapsed to single
    spaces. Malformed markup is parsed on a best-effort basis, in linear time.

    A null or empty page yields empty text. Regions that tie for the maximum are all kept. Duplicate
    rows are processed independently. Other columns are ignored, and result columns overwrite
    ``keep`` columns of the same name.
    """

    def extract_batch(htmls: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    html_to_main_text(html, window, threshold)
                    for html in htmls.to_pylist()
                ]
            )
        ]

    sanitised = pages.withColumn("html", make_valid_utf8("html"))
    texts = annotate(sanitised, ["html"], extract_batch, "text string", keep)
    return texts.withColumn("n_chars", length("text").cast("long"))
