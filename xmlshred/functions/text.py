"""Column functions over raw XML text and parsed text values.

Everything here is a built-in Spark expression (regular expressions run in the
JVM), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# XML white space: space, tab, carriage return and line feed.
WS = "[ \\t\\r\\n]"
NON_WS = "[^ \\t\\r\\n]"

# What may stand before the root element: white space, comments, processing
# instructions and one document type with declarations in brackets. Possessive
# quantifiers keep the JVM's matcher from recursing, however long the text is.
_MISC = f"(?:{WS}++|<!--[^-]*+(?:-(?!->)[^-]*+)*+-->|<\\?(?![xX][mM][lL][\\s?])[^?]*+(?:\\?(?!>)[^?]*+)*+\\?>)"
_DOCTYPE = "<!DOCTYPE[^>\\[]*+(?:\\[[^\\]]*+\\][^>]*+)?+>"
_HEAD = f"^\\uFEFF?+(?:<\\?xml{WS}[^?]*+\\?>)?+(?:{_MISC}*+{_DOCTYPE})?+"

BOM = "\ufeff"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty or white-space-only text becomes NULL; other text is kept as written."""
    c = _col(c)
    return F.when(c.rlike(NON_WS), c)


_WS_CHARS = " \t\r\n"


def trim_ws(c) -> Column:
    """Remove XML white space (space, tab, CR, LF) from both ends."""
    return F.trim(_col(c), F.lit(_WS_CHARS))


def rtrim_ws(c) -> Column:
    """Remove XML white space from the end."""
    return F.rtrim(_col(c), F.lit(_WS_CHARS))


def is_blank(c) -> Column:
    """True for empty or white-space-only text (NULL stays NULL)."""
    return F.ltrim(_col(c), F.lit(_WS_CHARS)) == ""  # stops at the first other character


def strip_bom(c) -> Column:
    """Remove one leading UTF-8 byte-order mark."""
    c = _col(c)
    return F.when(c.startswith(BOM), F.substring(c, F.lit(2), F.length(c))).otherwise(c)


def without_head(xml) -> Column:
    """The text without byte-order mark, XML declaration and document type, none of
    which may stand inside an element."""
    return F.regexp_replace(_col(xml), _HEAD, "")


def root_tag(xml) -> Column:
    """The name of a well-formed document's first element."""
    return F.regexp_extract(without_head(xml), f"^{_MISC}*+<([^\\s/>]++)", 1)


# Markup whose inside holds no names: character data, comments, text and quoted values.
_NO_NAMES = "<!\\[CDATA\\[[\\s\\S]*?\\]\\]>|<!--[\\s\\S]*?-->|>[^<]*|=\\s*\"[^\"]*\"|=\\s*'[^']*'"


def exact_names(xml, tags, attributes) -> Column:
    """The text with every tag and attribute renamed that differs from one of ``tags`` or
    ``attributes`` in case alone.

    Spark's parser matches names without regard to case unless the session says
    otherwise, so ``<requid>`` would be read as ``<RequId>``. Doubling such a name
    makes it one that nobody declared. Most texts hold no such name and stay as they are."""
    xml = _col(xml)
    any_of = lambda names: "|".join(f"\\Q{n}\\E" for n in sorted(names)) or "(?!)"
    # Both start with one character, so most of the text is passed over quickly. An equals sign
    # after white space may belong to any attribute.
    tag = f"<(?!/|(?:{any_of(tags)})[\\s/>])(?i:{any_of(tags)})[\\s/>]"
    attribute = f"=(?<=\\s(?i:{any_of(attributes)})?=)(?<!\\s(?:{any_of(attributes)})=)"
    known = any_of({*tags, *attributes})
    other = f"(</?|\\s)(?!(?:{known})[\\s/>=])((?i:{known}))(?=[\\s/>=])"
    return F.when(xml.rlike(tag) | xml.rlike(attribute), F.regexp_replace(xml, f"({_NO_NAMES})|{other}", "$1$2$3$3")).otherwise(xml)


def xml_fingerprint(xml) -> Column:
    """SHA-1 of the UTF-8 bytes of the text exactly as stored, as 40 hex digits."""
    return F.sha1(_col(xml).cast("binary"))
