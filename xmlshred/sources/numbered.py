"""Every element of a document as a row, for questions that no schema foresees.

Elements are numbered by their start tags, the root being 0. An element's descendants have
the numbers after its own up to ``last``, so elements above and below each other are found
by comparing numbers.
"""

from __future__ import annotations

from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .elements import XML_SPACE, digest

CHILD = "struct<tag:string,many:boolean,first:int,last:int>"
FIELDS = f"no:int,last:int,path:string,text:string,fingerprint:string,salted:string,children:array<{CHILD}>"


class _Open:
    """An element that has begun: its row so far, and its content as digests and pieces of text."""

    def __init__(self, no: int, path: str, tag: str, attributes: dict[str, str]):
        self.no, self.path, self.tag, self.attributes = no, path, tag, attributes
        self.content: list[tuple[str, str]] = []
        self.tags: list[str] = []
        self.pieces: list[str] = []
        self.texts: list[str] = []

    def end_piece(self) -> None:
        piece, self.pieces = "".join(self.pieces), []
        self.texts.append(piece)
        if piece.strip(XML_SPACE):
            self.content.append(("text", piece))

    def children(self) -> list[tuple[str, bool, int, int]]:
        """Each child tag: whether it occurs twice, and where its first and last stand, like neighbours counting once."""
        places, seen, at = {}, {}, -1
        for i, tag in enumerate(self.tags):
            at += i == 0 or self.tags[i - 1] != tag
            places.setdefault(tag, [at, at])[1] = at
            seen[tag] = seen.get(tag, 0) + 1
        return [(t, seen[t] > 1, *places[t]) for t in sorted(places)]


def element_rows(xml: str | None) -> list[dict] | None:
    """The elements of a text in order of their numbers, or None if it is not a well-formed document.

    ``text`` is all text directly inside an element, None if blank. ``fingerprint`` stands for its tag,
    attributes, texts and child elements in order, and ``salted`` for that and the parent's ``salted``."""
    if xml is None:
        return None
    rows: list[dict] = []
    parents: list[int | None] = []
    stack: list[_Open] = []

    def start(tag: str, attributes: dict[str, str]) -> None:
        if stack:
            stack[-1].end_piece()
            stack[-1].tags.append(tag)
        parents.append(stack[-1].no if stack else None)
        stack.append(_Open(len(rows), f"{stack[-1].path}/{tag}" if stack else tag, tag, attributes))
        rows.append({})

    def end(_: str) -> None:
        e = stack.pop()
        e.end_piece()
        text, named = "".join(e.texts), [x for pair in sorted(e.attributes.items()) for x in pair]
        fingerprint = digest(e.tag, str(len(named)), *named, *[x for pair in e.content for x in pair])
        rows[e.no] = {"no": e.no, "last": len(rows) - 1, "path": e.path, "text": text if text.strip(XML_SPACE) else None,
                      "fingerprint": fingerprint, "children": e.children()}
        if stack:
            stack[-1].content.append(("element", fingerprint))

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = lambda text: stack[-1].pieces.append(text)
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return None
    for row, parent in zip(rows, parents):
        row["salted"] = digest(row["fingerprint"], None if parent is None else rows[parent]["salted"])
    return rows


def numbered_elements(messages: DataFrame, *fields: str) -> DataFrame:
    """The messages' elements, one row each, with the columns of ``messages`` but ``xml``, and ``fields``
    of those that :func:`element_rows` names. Texts that are not well-formed give none."""
    names = [f.split(":")[0] for f in FIELDS.split(",", 6)]
    kinds = dict(zip(names, (f.split(":", 1)[1] for f in FIELDS.split(",", 6))))

    def chosen(xml: str | None) -> list[tuple]:
        return [tuple(r[f] for f in fields) for r in element_rows(xml) or ()]

    parsed = F.udf(chosen, "array<struct<" + ",".join(f"{f}:{kinds[f]}" for f in fields) + ">>", useArrow=True)
    keep = [c for c in messages.columns if c != "xml"]
    return messages.select(*keep, F.explode(parsed("xml")).alias("e")).select(*keep, "e.*")
