"""Column expressions for page-dump lines, stored state lines and run arguments.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen.  Spark's regular expressions are Java's, so ``.`` stops at line
terminators (LF, CR, U+0085, U+2028, U+2029): an element spanning one is not
matched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the page-per-line dump format: the first title element, the
# first text element (the page body) and every [[link]] of the body.  An
# opening tag ends at its first '>' for good: without that, a cut-off element
# would be searched again from every '>' in it.
TITLE_PATTERN = r"<title(?>.*?>)(.*?)</title>"
BODY_PATTERN = r"<text(?>.*?>)(.*?)</text>"
LINK_PATTERN = r"\[\[(.*?)\]\]"

# Closing tags; their lengths cut an element's content out of its match.
TITLE_CLOSE = "</title>"
BODY_CLOSE = "</text>"

# Separator of links in the text form of the graph state (each link is
# followed by it) and of the fields of a state line.
LINK_SEPARATOR = "//"
FIELD_SEPARATOR = "\t"

# A decimal number as Java's Double.toString prints it: 0.0123, 4.5E-4, 1.0.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A typed jump factor: a decimal number with an optional f/F/d/D suffix.
TYPED_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?\z"
# A typed integer argument: optional sign, ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Characters up to U+0020, which Java's String.trim removes at both ends.
CONTROL_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(value: Column | str) -> Column:
    """The line with every tab turned into a space."""
    return F.replace(_col(value), F.lit("\t"), F.lit(" "))


def _element_match(line: Column, pattern: str) -> Column:
    # Group 0 is the whole element: never empty when the element exists, so
    # one regex pass tells both whether it exists and what it holds.
    return F.coalesce(F.regexp_extract(line, pattern, 0), F.lit(""))


def _element_content(match: Column, close_tag: str) -> Column:
    # The lazy opening-tag part always stops at the first '>' after the tag
    # name, so the content runs from there to just before the closing tag.
    start = F.instr(match, ">") + 1
    length = F.length(match) - start + 1 - len(close_tag)
    return F.when(match != "", match.substr(start, length))


def title_match(line: Column) -> Column:
    return _element_match(line, TITLE_PATTERN)


def body_match(line: Column) -> Column:
    return _element_match(line, BODY_PATTERN)


def title_of(match: Column) -> Column:
    """Content of a title element match, null when there was no match."""
    return _element_content(match, TITLE_CLOSE)


def body_of(match: Column) -> Column:
    """Content of a text element match, null when there was no match."""
    return _element_content(match, BODY_CLOSE)


def links_of(body: Column | str) -> Column:
    """Every [[link]] of a body, verbatim and in order, repeats kept.

    What follows the last ``]]`` holds no link; left in, it would be searched
    again from every unclosed ``[[`` in it.
    """
    text = _col(body)
    closed = text.substr(F.lit(1), F.length(text) - F.length(F.substring_index(text, "]]", -1)))
    return F.regexp_extract_all(closed, F.lit(LINK_PATTERN), 1)


def linked_title(link: Column) -> Column:
    """The page that a link names: its text up to the first ``|``, then up to the first ``#``."""
    return F.substring_index(F.substring_index(link, "|", 1), "#", 1)


def drop_trailing_empty(arr: Column) -> Column:
    """The array without its trailing empty strings, as Java's String.split returns it."""
    last_filled = F.array_position(F.reverse(F.transform(arr, lambda x: x != "")), True)
    keep = F.when(last_filled == 0, F.lit(0)).otherwise(F.size(arr) - last_filled + 1)
    return F.slice(arr, 1, keep)


def split_link_text(text: Column) -> Column:
    """Split a '//'-separated link field, dropping trailing empty pieces."""
    return drop_trailing_empty(F.split(text, LINK_SEPARATOR, -1))


def join_link_text(links: Column | str) -> Column:
    """The text form of a link list: every link followed by '//'."""
    return F.array_join(F.transform(_col(links), lambda x: F.concat(x, F.lit(LINK_SEPARATOR))), "")


def resplit_links(links: Column | str) -> Column:
    """The targets a link list turns into after a round trip through its text form.

    ``['http://x', 'B']`` gives ``['http:', 'x', 'B']`` and ``['']`` gives ``[]``.
    """
    return split_link_text(join_link_text(links))


def parse_decimal(text: Column) -> Column:
    """A decimal number like 0.0123 or 4.5E-4 as a double, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def trim_control(text: Column) -> Column:
    """The text without leading and trailing characters up to U+0020."""
    return F.regexp_replace(text, CONTROL_TRIM_PATTERN, "")


def parse_jump_factor(raw: Column) -> Column:
    """A typed jump factor as a double, or null when it is not a decimal number."""
    t = trim_control(raw)
    value = F.regexp_replace(t, "[fFdD]$", "").try_cast("double")
    # A literal too large for a double reads as infinity, which is no valid number.
    finite = F.abs(value) < F.lit(float("inf"))
    return F.when(t.rlike(TYPED_DECIMAL_PATTERN) & finite, value)


def parse_int_argument(raw: Column) -> Column:
    """A typed integer argument within the 32-bit range, else null."""
    wide = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("decimal(38,0)"))
    in_range = (wide >= F.lit(-(2**31))) & (wide <= F.lit(2**31 - 1))
    return F.when(in_range, wide.cast("int"))


def utf16_order_key(title: Column | str) -> Column:
    """A sort key ordering strings by UTF-16 code units instead of code points."""
    return F.encode(_col(title), "UTF-16BE")


def format_rank(rank: Column | str) -> Column:
    """A rank as text: plain decimal from 0.001 on, else like 1.0E-4; shortest digits."""
    return _col(rank).cast("string")
