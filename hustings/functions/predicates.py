"""Case-insensitive predicates for matching text to topic terms. Null text never matches."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions.text import Text


def normalize_terms(terms: Sequence[str]) -> list[str]:
    """Lowercase search terms. Reject a bare string, which would be iterated as characters."""
    if isinstance(terms, str) or not terms:
        raise ValueError(f"Expected a list of one or more terms, got {terms!r}")
    return [term.lower() for term in terms]


def _contains_conditions(text: Text, terms: Sequence[str]) -> list[Column]:
    lowered = F.lower(text)
    return [lowered.contains(term) for term in normalize_terms(terms)]


def contains_all(text: Text, terms: Sequence[str]) -> Column:
    """Check whether the text contains every term as a substring."""
    return reduce(operator.and_, _contains_conditions(text, terms))


def contains_any(text: Text, terms: Sequence[str]) -> Column:
    """Check whether the text contains any term as a substring."""
    return reduce(operator.or_, _contains_conditions(text, terms))


def contains_any_word(text: Text, terms: Sequence[str]) -> Column:
    """Check whether any term occurs as a whole word, with no adjacent ASCII letter or digit."""
    alternation = "|".join(re.escape(term) for term in normalize_terms(terms))
    return F.lower(text).rlike(f"(?<![0-9a-z])(?:{alternation})(?![0-9a-z])")
