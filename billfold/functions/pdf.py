"""Build and parse one-page PDFs that have a single uncompressed Latin-1 content stream."""

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    instr,
    left,
    lit,
    locate,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

from billfold.functions.text import WHITE_SPACE, strip

ENCODING = "ISO-8859-1"

# Page geometry, in points.
FONT_SIZE = 10
LEFT_MARGIN = 50
TOP_LINE = 750
BOTTOM_MARGIN = 50
LINE_HEIGHT = 14
LINES_PER_PAGE = (TOP_LINE - BOTTOM_MARGIN) // LINE_HEIGHT + 1

# PDF string escape sequences, in the order they are unescaped.
_ESCAPES = (("\\\\", "\\"), ("\\(", "("), ("\\)", ")"))

_STREAM_START = "stream\n"
_STREAM_END = "\nendstream"

# The last alternative consumes the rest of a line with no valid Tj (show text) operation, which
# keeps matching linear-time on corrupt files.
_SHOW_TEXT_PATTERN = rf"(?d)\G[^(]*\((?:(.[^)\n]*+.*?)\)[{WHITE_SPACE}]*+Tj|.*+)"

# The content stream is the last object of a file, so every offset before it is a constant.
_PDF_PREFIX = (
    "%PDF-1.4\n",
    "1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n",
    "2 0 obj\n<< /Type /Pages /Kids [3 0 R] /Count 1 >>\nendobj\n",
    "3 0 obj\n<< /Type /Page /Parent 2 0 R /MediaBox [0 0 612 792] /Contents 5 0 R"
    " /Resources << /Font << /F1 4 0 R >> >> >>\nendobj\n",
    "4 0 obj\n<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"
    "\nendobj\n",
)
_PDF_SUFFIX = (
    "xref\n0 6\n0000000000 65535 f \n"
    + "".join(
        f"{offset:010d} 00000 n \n" for offset in accumulate(map(len, _PDF_PREFIX))
    )
    + "trailer\n<< /Size 6 /Root 1 0 R >>\nstartxref\n"
)


def build_page_stream(lines: Column) -> Column:
    """Build a content stream from text lines, truncated to one page."""

    def render_line(line: Column, index: Column) -> Column:
        escaped = regexp_replace(line, r"[\\()]", r"\\$0")
        y_position = TOP_LINE - index * LINE_HEIGHT
        return concat(
            lit(f"1 0 0 1 {LEFT_MARGIN} "),
            y_position,
            lit(" Tm\n("),
            escaped,
            lit(") Tj\n"),
        )

    text_ops = array_join(transform(F.slice(lines, 1, LINES_PER_PAGE), render_line), "")
    latin1_ops = regexp_replace(text_ops, r"[^\x00-\xFF]", "?")
    return concat(lit(f"BT\n/F1 {FONT_SIZE} Tf\n"), latin1_ops, lit("ET"))


def build_pdf_bytes(stream: Column) -> Column:
    """Build a complete PDF file from an encoded content stream."""
    prefix = concat(
        lit("".join(_PDF_PREFIX) + "5 0 obj\n<< /Length "),
        octet_length(stream),
        lit(f" >>\n{_STREAM_START}"),
    )
    object_end = f"{_STREAM_END}\nendobj\n"
    xref_offset = octet_length(prefix) + octet_length(stream) + len(object_end)
    suffix = concat(lit(object_end + _PDF_SUFFIX), xref_offset, lit("\n%%EOF\n"))
    return concat(prefix.cast("binary"), stream, suffix.cast("binary"))


def from_first_stream(text: Column) -> Column:
    """Return the text after the first ``stream`` keyword, or an empty string if there is none."""
    keyword_position = nullif(instr(text, _STREAM_START), lit(0))
    return coalesce(substr(text, keyword_position + len(_STREAM_START)), lit(""))


def until_stream_end(text: Column) -> Column:
    """Return the shortest non-empty prefix followed by ``endstream``, or else an empty string."""
    return left(text, locate(_STREAM_END, text, 2) - 1)


def extract_text_lines(stream: Column) -> Column:
    """Extract the non-empty strings from a content stream in order, then unescape and trim them."""

    def unescape_and_trim(raw_text: Column) -> Column:
        unescaped = raw_text
        for escaped, character in _ESCAPES:
            unescaped = replace(unescaped, lit(escaped), lit(character))
        return strip(when(raw_text.contains("\\"), unescaped).otherwise(raw_text))

    raw_strings = regexp_extract_all(stream, lit(_SHOW_TEXT_PATTERN), 1)
    return transform(array_remove(raw_strings, ""), unescape_and_trim)
