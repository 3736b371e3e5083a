"""Expressions for page titles, which are ``_``-separated words with an optional ``Namespace:`` prefix."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagepulse.functions.columns import ColumnOrName, column

# Namespace prefixes of non-article pages.
NAMESPACES = ("Talk", "User", "User_talk", "Category", "File", "Template", "Draft")
MAIN_NAMESPACE = "Main"


def title_namespace(title: ColumnOrName) -> Column:
    """Return the title's namespace, or null for a null title."""
    title = column(title)
    prefix = F.substring_index(title, ":", 1)
    has_namespace = title.contains(":") & prefix.isin(*NAMESPACES)
    return F.when(has_namespace, prefix).when(title.isNotNull(), MAIN_NAMESPACE)


def title_topic(title: ColumnOrName) -> Column:
    """Lowercase the title and replace spaces with ``_`` so that variants of the same topic match."""
    return F.replace(F.lower(title), F.lit(" "), F.lit("_"))


def title_words(title: ColumnOrName) -> Column:
    """Extract the distinct lowercase words (runs of letters and combining marks) after the first ``:``, if any."""
    body = F.substr(title, F.instr(title, ":") + 1)
    return F.array_distinct(
        F.regexp_extract_all(F.lower(body), F.lit(r"[\p{L}\p{M}]+"), 0)
    )


def looks_generated(title: ColumnOrName) -> Column:
    """Check whether a title contains a digit or an opening parenthesis, as script-generated titles often do."""
    return F.coalesce(column(title).rlike(r"[0-9(]"), F.lit(False))
