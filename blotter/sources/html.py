"""Items and fields from stored HTML pages, extracted with Spark's regex functions.

Stored pages are ordinary, loosely formed HTML (unclosed ``<br>``, markup in
script strings), which XML parsers reject. The extraction therefore works on
text: comments and the contents of ``script`` and ``style`` elements are
removed first, then flat elements are matched by tag and exact class. Child
elements of a container are told from what lies in them by counting how deep
its tags are nested.

Only the latest successful fetch of each url counts; earlier failures and
stale copies are dropped by a ``max_by`` aggregate per url.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import cells

_COMMENT = r"(?s)<!--.*?-->"
_SCRIPT = r"(?is)<script\b[^>]*>.*?</script\s*>"
_STYLE = r"(?is)<style\b[^>]*>.*?</style\s*>"
_TAG = r"(?s)<[^>]*>"


def latest_successful(pages: DataFrame, status: int = 200) -> DataFrame:
    """One row per url: the html of its latest fetch with the given status."""
    ok = pages.where(F.col("http_status") == status)
    return ok.groupBy("url").agg(F.max_by("html", "fetched_at").alias("html"))


def visible_markup(html: Column) -> Column:
    """Markup without comments and without script or style contents."""
    for pattern in (_COMMENT, _SCRIPT, _STYLE):
        html = F.regexp_replace(html, pattern, "")
    return html


def _class_attr(css_class: str) -> str:
    q = css_class.replace(".", r"\.")
    return r"""\sclass\s*=\s*(?:"%s"|'%s')""" % (q, q)


def element_text(markup: Column) -> Column:
    """Text with tags removed, tabs and newlines deleted, then trimmed."""
    return cells.clean_text(F.regexp_replace(markup, _TAG, ""))


def list_items(pages: DataFrame, tag: str = "li", css_class: str = "result") -> DataFrame:
    """One row per element ``<tag class="css_class">`` in page order.

    Output ``(page_url, item_no, text, href)``: ``text`` is the item's text
    content, ``href`` the first link's target as written (NULL without one).
    """
    pattern = r"(?is)<%s\b[^>]*%s[^>]*>(.*?)</%s\s*>" % (tag, _class_attr(css_class), tag)
    items = pages.select(
        F.col("url").alias("page_url"),
        F.posexplode(F.regexp_extract_all(visible_markup(F.col("html")), F.lit(pattern), 1))
        .alias("pos", "item"))
    # The first a element decides: its href as written, NULL if it has none.
    first_a = F.regexp_extract("item", r"(?is)<a\b[^>]*>", 0)
    href = F.regexp_extract(first_a, r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", 0)
    value = F.regexp_replace(href, r"""(?is)^\s*href\s*=\s*["']?|["']$""", "")
    has_link = first_a.rlike(r"(?is)\shref\s*=")
    return items.select(
        "page_url", (F.col("pos") + 1).cast("int").alias("item_no"),
        element_text(F.col("item")).alias("text"),
        F.when(has_link, value).alias("href"))


def child_blocks(pages: DataFrame, container_class: str = "scorebox_meta",
                 tag: str = "div") -> DataFrame:
    """The texts of a container's child elements, in order, per page.

    Output ``(url, blocks)`` with ``blocks`` an array of child texts; pages
    without the container get an empty array.
    """
    after_open = F.regexp_extract(
        visible_markup(F.col("html")),
        r"(?is)<%s\b[^>]*%s[^>]*>(.*)" % (tag, _class_attr(container_class)), 1)
    pieces = F.regexp_extract_all(after_open, F.lit(r"(?is)</?%s\b[^>]*>|[^<]+|<" % tag), 0)
    opens, closes = (lambda x: x.rlike(r"(?i)^<%s\b" % tag)), (lambda x: x.rlike(r"(?i)^</%s\b" % tag))

    def step(state: Column, piece: Column) -> Column:
        """``depth`` counts open tags (-1: the container has ended), ``inner`` collects the current child."""
        depth, inner, blocks = state["depth"], state["inner"], state["blocks"]
        ended = closes(piece) & (depth == 1)
        return F.when(depth < 0, state).otherwise(F.struct(
            F.when(opens(piece), depth + 1).when(closes(piece), depth - 1).otherwise(depth).alias("depth"),
            F.when((depth > 0) & ~ended, F.concat(inner, piece)).otherwise("").alias("inner"),
            F.when(ended, F.concat(blocks, F.array(inner))).otherwise(blocks).alias("blocks")))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("inner"), F.array().cast("array<string>").alias("blocks"))
    children = F.aggregate(pieces, start, step, lambda state: state["blocks"])
    return pages.select("url", F.transform(children, element_text).alias("blocks"))


def fields_by_position(blocks: DataFrame, positions: dict[str, int]) -> DataFrame:
    """Pick child texts by 1-based position; NULL where a page has fewer."""
    return blocks.select("url", *[
        F.try_element_at("blocks", F.lit(i)).alias(name) for name, i in positions.items()])


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve a link against the page url (absolute, site- or path-relative)."""
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)", 1)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    folder = F.regexp_extract(base, r"^(.*/)", 1)
    return (F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), href)
            .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
            .when(href.startswith("/"), F.concat(origin, href))
            .otherwise(F.concat(folder, href)))
