"""Keyword theme tagging as one ordered ``CASE`` expression.

A review's theme is the first theme, in taxonomy order, with a keyword that
occurs as a substring anywhere in the lower-cased text; otherwise ``other``.
Substring matching over-matches on purpose ("plastic" is durability, "because"
is usability), which keeps the rule simple and predictable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_THEME = "other"

# The default operational taxonomy, in priority order: theme and its keywords.
DEFAULT_THEMES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("delivery", ("delivery", "ship", "shipping", "arrived")),
    ("packaging", ("package", "packaging", "box", "sealed")),
    ("product_quality", ("quality", "build", "material")),
    ("durability", ("durable", "durability", "last", "broke")),
    ("price", ("price", "cost", "value", "expensive", "cheap")),
    ("customer_service", ("support", "service", "refund", "seller")),
    ("usability", ("easy", "use", "setup", "install")),
    ("defects", ("defect", "broken", "fault", "issue")),
)


def _theme_matches(text: Column, themes) -> list[tuple[str, Column]]:
    """Each theme with keywords, and whether ``text`` (NULL counts as empty) has one of them."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return [(theme, reduce(Column.__or__, [lowered.contains(word.lower()) for word in keywords])) for theme, keywords in themes if keywords]


def keyword_theme(text: Column, themes=DEFAULT_THEMES) -> Column:
    """First matching theme of ``text``, else ``other``."""
    return F.coalesce(*(F.when(found, F.lit(theme)) for theme, found in _theme_matches(text, themes)), F.lit(OTHER_THEME))


def mentioned_themes(text: Column, themes=DEFAULT_THEMES) -> Column:
    """All matching themes of ``text``; an empty array if there are none."""
    return F.array_compact(F.array(*(F.when(found, F.lit(theme)) for theme, found in _theme_matches(text, themes))))
