"""Cut web pages into text blocks, each with the path of tags around it."""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead title tr ul".split()
)
CLOSED_BY_NEXT = frozenset("dd dt li option p td th tr".split())
# Content up to the end tag is not read.  Without an end tag, that of the first kind runs to the end of the page.
UNSEEN_TEXT, UNSEEN_TAGS = "script|style|textarea|iframe", "template|noscript|svg|select|object"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<unseen_text>{UNSEEN_TEXT})(?=[\s/>])[^>]*+>.*?(?:</(?P=unseen_text)\s*>|\Z)"
    r"|<svg(?=[\s/])[^>]*+(?<=/)>"
    rf"|<(?P<unseen>{UNSEEN_TAGS})(?=[\s/>])[^>]*+>.*?</(?P=unseen)\s*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z!?/][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BUCKETS = 512
MOST_STEPS = 12  # further names of a tag are as near to its text as the one before them


@dataclass
class Block:
    text: str
    path: int  # number of its path in a PathTable
    linked: int  # characters inside links


class PathTable:
    """Numbers the tag paths seen so far and keeps the hashed names on each.

    A path has a length in names, and the last place of every name on it.
    """

    def __init__(self):
        self.numbers: dict[tuple[int, str, str], int] = {}
        self.names: list[tuple[int, dict[int, int]]] = [(0, {})]

    def below(self, parent: int, tag: str, attributes: str) -> int:
        number = self.numbers.get((parent, tag, attributes))
        if number is None:
            parts = [tag]
            for values in NAMES.findall(attributes):
                parts += [part.lower() for part in NAME_PARTS.findall("".join(values))]
            length, places = self.names[parent]
            # The last tag also counts as a name of its own: <p> in <footer> is not <footer> in <p>.
            own = {zlib.crc32(part.encode()) % BUCKETS: length + min(i, MOST_STEPS) for i, part in enumerate(parts)}
            number = self.numbers[(parent, tag, attributes)] = len(self.names)
            self.names.append((length + min(len(parts), MOST_STEPS + 1), places | own))
        return number


def read_blocks(page: str, paths: PathTable) -> list[Block]:
    """Texts of the page in order, white space as single spaces, character references decoded.

    Unclosed and stray tags are tolerated.  Scripts, styles, comments and other
    content that a reader does not see are left out.
    """
    blocks: list[Block] = []
    open_tags: list[tuple[str, int]] = [("", 0)]
    pieces: list[str] = []
    linked, in_link = 0, False

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(text, open_tags[-1][1], linked))
            pieces.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        text = token["text"]
        if text is not None:
            pieces.append(text)
            linked += len(text) if in_link else 0
            continue
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCK_TAGS:
            finish()
            if token["end"]:
                for depth in range(len(open_tags) - 1, 0, -1):
                    if open_tags[depth][0] == tag:
                        del open_tags[depth:]
                        break
            else:
                if open_tags[-1][0] == "p" or open_tags[-1][0] == tag and tag in CLOSED_BY_NEXT:
                    open_tags.pop()
                if tag != "hr":
                    open_tags.append((tag, paths.below(open_tags[-1][1], tag, token["attributes"])))
    finish()
    return blocks
