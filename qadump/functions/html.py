"""Column expressions that take posts written in HTML apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_END = "</code></pre>"
_CODE_START = r"<pre(?: [^>]*+)?><code>"

#: White space that makes no text block by itself.
_HAS_TEXT = r"[^ \t\r\n]"

LINK = r"""(?i)https?://[^ \t\r\n"'<>)\]]*+"""


def split_blocks(body: Column) -> Column:
    """The text and code blocks of a post in order: an array of ``kind, content``.

    A code block is what stands in ``<pre><code>`` up to the next ``</code></pre>``, even if it
    is empty; ``<pre>`` may have attributes.  What is between code blocks is text with its tags,
    unless it is white space only.  A start that is never closed is text.  NULL has no blocks.
    """
    # Up to its last end tag, every code block of a body is closed; the rest is text.  So no
    # start ever makes the search run through to the end in vain.
    rest = F.substring_index(body, CODE_END, -1)
    closed = F.substring(body, F.lit(1), F.length(body) - F.length(rest))
    texts = F.split(closed, f"(?s){_CODE_START}.*?{CODE_END}", -1)
    codes = F.regexp_extract_all(closed, F.lit(f"(?s){_CODE_START}(.*?){CODE_END}"), F.lit(1))
    parts = F.array(F.struct(texts.alias("texts"), codes.alias("codes"), rest.alias("rest")))
    # One struct in an array binds the parts, so that they are computed once and not per block.
    blocks = F.transform(parts, lambda p: F.flatten(F.transform(p["texts"], lambda text, i: F.array(
        F.struct(F.lit("text").alias("kind"),
                 F.when(i == F.size(p["codes"]), F.concat(text, p["rest"])).otherwise(text).alias("content")),
        F.struct(F.lit("code").alias("kind"), F.get(p["codes"], i).alias("content"))))))[0]
    return F.filter(blocks, lambda b: F.when(b["kind"] == "text", b["content"].rlike(_HAS_TEXT)).otherwise(
        b["content"].isNotNull()))


def web_links(text: Column) -> Column:
    """All web links in ``text``, in order, without punctuation at their end.

    A link starts with ``http://`` or ``https://`` in any case and ends before white space,
    quotes, angle brackets and closing brackets.
    """
    links = F.transform(F.regexp_extract_all(text, F.lit(LINK), F.lit(0)), lambda link: F.rtrim(link, F.lit(".,;:!?")))
    return F.filter(links, lambda link: ~link.endswith("//") | (F.length(link) > 8))


def link_host(link: Column) -> Column:
    """The host of a web link, with A-Z in lower case."""
    return F.translate(F.regexp_extract(link, "//([^/:?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
