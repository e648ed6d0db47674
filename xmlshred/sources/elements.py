"""Elements of one document as a tree, for jobs that cannot declare a schema.

Spark's XML parser returns only what a schema names. :func:`parse_elements` reads
whatever a document holds: names by case, text apart from child elements, and a
digest for each element that depends on its content but not on its layout.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from xml.parsers import expat

from ..functions.text import BOM

XML_SPACE = " \t\r\n"


@dataclass(slots=True)
class XmlElement:
    tag: str
    attributes: dict[str, str]
    children: list["XmlElement"] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    digest: str = ""

    @property
    def text(self) -> str | None:
        """The text directly inside the element, or None if it is only white space."""
        text = "".join(self.parts)
        return text if text.strip(XML_SPACE) else None

    def placed_children(self) -> Iterator[tuple["XmlElement", int]]:
        """Each child with its position among the children of the same tag."""
        seen: Counter[str] = Counter()
        for child in self.children:
            yield child, seen[child.tag]
            seen[child.tag] += 1


def digest(*parts: str | None) -> str:
    """SHA-1 of the parts; None differs from an empty text, and no two lists of parts run together."""
    sha = hashlib.sha1()
    for part in parts:
        data = b"" if part is None else part.encode("utf-8")
        sha.update(b"-" if part is None else b"%d:" % len(data))
        sha.update(data)
    return sha.hexdigest()


def parse_elements(xml: str | None) -> XmlElement | None:
    """The root element, or None if the text is null or not a well-formed document."""
    if xml is None:
        return None
    document = XmlElement("", {})
    open_elements = [document]

    def start(tag: str, attributes: dict[str, str]) -> None:
        element = XmlElement(tag, attributes)
        open_elements[-1].children.append(element)
        open_elements.append(element)

    def end(_: str) -> None:
        e = open_elements.pop()
        named = [x for pair in sorted(e.attributes.items()) for x in pair]
        e.digest = digest(e.tag, e.text, str(len(named)), *named, *[c.digest for c in e.children])

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = lambda text: open_elements[-1].parts.append(text)
    try:
        parser.Parse(xml.removeprefix(BOM).lstrip(XML_SPACE), True)
    except expat.ExpatError:
        return None
    return document.children[0]
