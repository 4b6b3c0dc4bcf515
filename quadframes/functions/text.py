"""Text and language tag matching for literals."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def lowercase_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so non-ASCII characters are never case-folded to ASCII."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether the text contains a substring, ignoring ASCII case."""
    return lowercase_ascii(text).contains(lowercase_ascii(F.lit(substring)))


def language_matches(lang: Column, language_range: str) -> Column:
    """Check a tag against a language range: ``en`` matches ``en`` and ``en-GB`` but not ``enm``."""
    return F.concat(lowercase_ascii(lang), F.lit("-")).startswith(
        language_range.lower() + "-"
    )


def language_rank(lang: Column, preferred: Sequence[str]) -> Column:
    """Rank a tag (0 is best): each preferred language then its variants, untagged, then others."""
    conditions = []
    for language in preferred:
        conditions += [lang == language, lang.startswith(language + "-")]
    conditions += [lang.isNull(), F.lit(True)]
    return F.coalesce(
        *(F.when(condition, rank) for rank, condition in enumerate(conditions))
    )
