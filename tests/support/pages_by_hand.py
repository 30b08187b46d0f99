"""Reference implementation of offer and snapshot extraction, using the standard library's HTML parser."""

import re
from decimal import Decimal
from html.parser import HTMLParser

from stayhouse.collection.hotels import HOTEL_KEYWORDS
from stayhouse.collection.offers import ROOM_KEYWORDS
from stayhouse.schema import HOTELS, PAGES
from tests.support.tables import read_rows


class Node:
    def __init__(self, tag, attributes, ancestors):
        self.tag = tag
        self.attributes = attributes
        self.ancestors = ancestors
        self.classes = attributes.get("class") or ""
        self.inside, self.pieces = [], []

    def first(self, predicate):
        return next(filter(predicate, self.inside), None)

    def part(self, test_id):
        return self.first(lambda node: node.attributes.get("data-testid") == test_id)


class PageParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Node("", {}, [])
        self.open = [self.root]
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs), self.open[::-1])
        for ancestor in self.open:
            ancestor.inside.append(node)
        if tag not in ("br", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        assert self.open.pop().tag == tag

    def handle_data(self, data):
        for node in self.open:
            node.pieces.append(data)


def _extract_text(node):
    return " ".join("".join(node.pieces).split()) if node else ""


def _extract_digits(node):
    return re.sub("[^0-9]", "", _extract_text(node)) or None


def _parse_card(card):
    link = card.part("title-link")
    href = ((link and link.attributes.get("href")) or "").split("?")[0]
    units = card.part("recommended-units")
    fallback_score_node = card.first(
        lambda node: node.tag == "div" and "a3b8729ab1" in node.classes.split()
    )
    score = re.search(
        "[0-9]+[.,][0-9]+",
        _extract_text(card.part("review-score") or fallback_score_node),
    )
    price = _extract_digits(card.part("price-and-discounted-price"))
    return {
        "hotel_name": (
            (_extract_text(card.part("title")) or None)
            if card.part("title")
            else "Unknown"
        ),
        "hotel_link": (
            "https://www.staylo.example" + href
            if href.startswith("/")
            else href or None
        ),
        "room_type_raw": _extract_text(
            units and units.first(lambda node: node.tag == "h4")
        )
        or None,
        "rating_score": score and score[0].replace(",", "."),
        "price_digits": price,
        "is_sold_out": price is None,
    }


def _parse_tile(name):
    price_nodes = (
        ancestor.first(lambda node: "price" in node.classes.lower())
        for ancestor in name.ancestors[:5]
    )
    price = _extract_digits(next(filter(None, price_nodes), None))
    label = "".join(fragment.strip() for fragment in name.pieces)
    return {
        "hotel_name": label or None,
        "price_digits": price,
        "is_sold_out": not int(price or 0),
    }


def offers(page):
    nodes = PageParser(page["html"]).root.inside
    platform = page["source_platform"].lower()
    cards = [
        node
        for node in nodes
        if (node.tag, node.attributes.get("data-testid")) == ("div", "property-card")
    ]
    name_nodes = [node for node in nodes if "pdv__hotel--name" in node.classes.split()]
    parsed_offers = {
        "staylo": map(_parse_card, cards),
        "roamvi.example": map(_parse_tile, name_nodes),
    }.get(platform, [])
    return [
        {"page_id": page["page_id"], "position": position, **offer}
        for position, offer in enumerate(parsed_offers, 1)
    ]


def snapshots(data_dir):
    """Yield the snapshots from all of the dataset's pages in fetch order, without snapshot IDs."""
    hotels = sorted(read_rows(data_dir, HOTELS), key=lambda hotel: hotel["hotel_id"])
    ids_by_name = {
        hotel["hotel_name"].strip().lower(): hotel["hotel_id"]
        for hotel in hotels
        if hotel["hotel_name"]
    }
    max_id = max([0, *(hotel["hotel_id"] for hotel in hotels)])

    def resolve_hotel_id(name):
        nonlocal max_id
        if name is None:
            return -1
        name = name.strip().lower()
        if matched_ids := [
            hotel_id for keyword, hotel_id in HOTEL_KEYWORDS.items() if keyword in name
        ]:
            return matched_ids[0]
        if name not in ids_by_name:
            ids_by_name[name] = max_id = max_id + 1
        return ids_by_name[name]

    for page in sorted(
        read_rows(data_dir, PAGES),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    ):
        for offer in offers(page):
            name, digits, room = (
                offer.pop("hotel_name"),
                offer.pop("price_digits"),
                offer.get("room_type_raw", "-"),
            )
            price = (
                None
                if offer["is_sold_out"] or int(digits) >= 10**13
                else Decimal(digits)
            )
            room_type_ids = room and [
                code
                for keyword, code in ROOM_KEYWORDS.items()
                if keyword in room.lower()
            ] + ["RT01"]
            yield dict.fromkeys(["hotel_link", "room_type_raw", "rating_score"]) | {
                **offer,
                **{
                    column: page[column]
                    for column in ("checkin_date", "checkout_date", "source_platform")
                },
                "snapshot_datetime": page["fetched_at"],
                "checkin_date_key": int(f"{page['checkin_date']:%Y%m%d}"),
                "search_los": (page["checkout_date"] - page["checkin_date"]).days,
                "hotel_id": resolve_hotel_id(name),
                "competitor_hotel_name": name,
                "location_area": "Pearl Strand",
                "mapped_room_type_id": room_type_ids and room_type_ids[0],
                "listed_price_vnd": price,
                "discounted_price_vnd": price,
                "scrape_status": "success",
            }
