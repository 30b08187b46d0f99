"""Parse listings from stored HTML pages.

This is the only step that depends on element nesting, which Spark's string functions cannot handle.
It extracts raw text only; `offers` does the cleaning in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape
from itertools import islice
from xml.etree.ElementTree import Element, SubElement

import pyarrow as pa

FIELDS = ("name", "href", "room", "rating", "price")

RATING_FALLBACK_CLASS = "a3b8729ab1"
TILE_NAME_CLASS = "pdv__hotel--name"
TILE_PRICE_MAX_ANCESTORS = 5

# HTML void elements, which have no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_MARKUP = re.compile(
    r"""(<!--.*?-->|<(?:script[\s>].*?</script|style[\s>].*?</style|[a-z/!?])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>)""",
    re.DOTALL | re.IGNORECASE,
)
_TAG_NAME = re.compile(r"</?([^\s/>]*)")
_ATTRIBUTE = re.compile(r"""\s([^\s=/>]++)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""")

Tag = tuple[str, str, dict[str, str]]
Listing = tuple[str | None, ...]


def read_listings(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per listing: the page columns except `html`, `position` and the raw `FIELDS`.

    A page with no listings, `layout` or `html` produces one row with null `position` and `FIELDS`.
    """
    parse_tag = lru_cache(maxsize=4096)(_parse_tag)
    parsers = {"cards": _parse_cards, "tiles": _parse_tiles}
    for batch in pages:
        rows = []
        for page_index, (html, layout) in enumerate(
            zip(batch["html"], batch["layout"].to_pylist())
        ):
            listings = (
                parsers[layout](_parse_html(html.as_py(), parse_tag))
                if layout and html.is_valid
                else ()
            )
            page_rows = [
                (page_index, position, *listing)
                for position, listing in enumerate(listings, 1)
            ]
            rows += page_rows or [(page_index, None, *[None] * len(FIELDS))]
        if rows:
            page_index, position, *fields = zip(*rows)
            page_data = batch.drop_columns("html").take(pa.array(page_index))
            listing_columns = [
                pa.array(position, pa.int32()),
                *(pa.array(field, pa.string()) for field in fields),
            ]
            yield pa.record_batch(
                [*page_data.columns, *listing_columns],
                [*page_data.schema.names, "position", *FIELDS],
            )


def _parse_tag(markup: str) -> Tag:
    """Parse a tag into its type ('opens', 'closes' or 'alone'), name and attributes."""
    name = _TAG_NAME.match(markup)[1].lower()
    if markup[1] == "/":
        return "closes", name, {}
    if markup[1] in "!?" or name in ("script", "style"):
        return "alone", "", {}
    attributes = {
        key.lower(): unescape("".join(value))
        for key, *value in _ATTRIBUTE.findall(markup)
    }
    return (
        "alone" if name in _VOID_ELEMENTS or markup.endswith("/>") else "opens",
        name,
        attributes,
    )


def _parse_html(html: str, parse_tag: Callable[[str], Tag]) -> Element:
    stack = [Element("#document")]
    tokens = _MARKUP.split(html)
    for markup, text in zip(tokens[1::2], tokens[2::2]):
        tag_type, name, attributes = parse_tag(markup)
        if tag_type == "opens":
            stack.append(SubElement(stack[-1], name, attributes))
            stack[-1].text = text
        elif tag_type == "alone":
            SubElement(stack[-1], name, attributes).tail = text
        else:
            _close_element(stack, name).tail = text
    return stack[0]


def _close_element(stack: list[Element], name: str) -> Element:
    """Close and return the innermost open element named `name`, or add a placeholder for an unmatched end tag."""
    for depth in range(len(stack) - 1, 0, -1):
        if (element := stack[depth]).tag == name:
            del stack[depth:]
            return element
    return SubElement(stack[-1], "")


def _get_text(element: Element | None) -> str | None:
    return None if element is None else "".join(map(unescape, element.itertext()))


def _filter_by_class(elements: Iterator[Element], name: str) -> Iterator[Element]:
    return (element for element in elements if name in element.get("class", "").split())


def _parse_cards(page: Element) -> Iterator[Listing]:
    for card in page.iterfind(".//div[@data-testid='property-card']"):
        by_test_id: dict[str, Element] = {}
        for element in card.iter():
            by_test_id.setdefault(element.get("data-testid"), element)
        if "review-score" not in by_test_id:
            by_test_id["review-score"] = next(
                _filter_by_class(card.iterfind(".//div"), RATING_FALLBACK_CLASS), None
            )
        yield (
            _get_text(by_test_id.get("title")),
            by_test_id.get("title-link", {}).get("href"),
            (
                _get_text(by_test_id["recommended-units"].find(".//h4"))
                if "recommended-units" in by_test_id
                else None
            ),
            _get_text(by_test_id["review-score"]),
            _get_text(by_test_id.get("price-and-discounted-price")),
        )


def _parse_tiles(page: Element) -> Iterator[Listing]:
    """Yield each hotel name with the first price under its nearest ancestor that contains a price."""
    parents = {child: parent for parent in page.iter() for child in parent}

    def iter_ancestors(element: Element) -> Iterator[Element]:
        while (element := parents.get(element)) is not None:
            yield element

    first_price: dict[Element, Element] = {}
    for element in page.iter():
        if "price" in element.get("class", "").lower():
            for ancestor in iter_ancestors(element):
                if first_price.setdefault(ancestor, element) is not element:
                    break
    for name in _filter_by_class(page.iter(), TILE_NAME_CLASS):
        price_containers = (
            ancestor
            for ancestor in islice(iter_ancestors(name), TILE_PRICE_MAX_ANCESTORS)
            if ancestor in first_price
        )
        hotel_name = "".join(unescape(fragment).strip() for fragment in name.itertext())
        yield hotel_name, None, None, None, _get_text(
            first_price.get(next(price_containers, None))
        )
