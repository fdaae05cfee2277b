"""Normalise plain documents and web pages to a common schema: text, declared language and origin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.llm.documents import select_texts

# Matches comments and non-content elements. An unclosed element extends to the end of the page.
BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(aside|footer|nav|script|style|title)[\s>].*?(?:</\1\s*>|\z)"
LINE_BREAK_TAG_PATTERN = r"(?i)</?(?:article|br|div|h[1-6]|li|p|section|tr)\b[^<>]*+>"
TAG_PATTERN = r"<[!/?a-zA-Z][^<>]*+>"
HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
# HTML entities to decode. The ampersand must come last to avoid double unescaping.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}

URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*?)\.?(?::\d*)?(?:/([^/?#]*)/|[/?#]|\s*$)"
# Matches a top-level domain or a common country-code second-level domain such as co.uk.
DOMAIN_SUFFIX_PATTERN = r"\.((?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"


def from_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text, declared, suffix, domain, host, section``, using the document's source as its host."""
    null_string = F.lit(None).cast("string")
    source = F.col("source").cast("string")
    metadata = {
        "declared": null_string,
        "suffix": null_string,
        "domain": null_string,
        "host": source,
        "section": null_string,
    }
    return select_texts(
        docs, *(column.alias(name) for name, column in metadata.items())
    )


def from_pages(pages: DataFrame) -> DataFrame:
    """Parse web pages into ``page_id, text, declared, suffix, domain, host, section``.

    ``section`` is the first directory in the URL path. Metadata missing from the HTML or URL is null.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.lower(F.col("url").cast("string"))
    host = _regexp_extract_or_null(url, URL_PATTERN)
    return pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        extract_page_text(html).alias("text"),
        F.lower(_regexp_extract_or_null(html, HTML_LANG_PATTERN)).alias("declared"),
        _regexp_extract_or_null(host, DOMAIN_SUFFIX_PATTERN).alias("suffix"),
        _regexp_extract_or_null(host, rf"(?:^|\.)([^.]+{DOMAIN_SUFFIX_PATTERN})").alias(
            "domain"
        ),
        host.alias("host"),
        _regexp_extract_or_null(url, URL_PATTERN, 2).alias("section"),
    )


def extract_page_text(html: Column) -> Column:
    """Extract text from HTML, one line per block element, dropping boilerplate such as menus and footers."""
    text = F.make_valid_utf8(html)
    for pattern, replacement in (
        (BOILERPLATE_PATTERN, ""),
        (LINE_BREAK_TAG_PATTERN, "\n"),
        (TAG_PATTERN, ""),
        (r"\n\s+", "\n"),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    for entity, character in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.btrim(text, F.lit("\n "))


def _regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    return F.get(F.array_remove(F.array(F.regexp_extract(text, pattern, group)), ""), 0)
