"""Column expressions shared by every model and mart."""

from civic_analytics.functions.text import (
    kpi_label,
    matches_category,
    non_blank,
    normalize_key,
    trim_spaces,
    is_blank,
)
from civic_analytics.functions.values import (
    attribute,
    attribute_text,
    elapsed_seconds,
    epoch_millis_to_timestamp,
    first_attribute,
    flexible_timestamp,
    has_attributes,
    try_decimal_double,
    try_number,
    try_timestamp,
    with_default,
)

__all__ = [
    "attribute",
    "attribute_text",
    "elapsed_seconds",
    "epoch_millis_to_timestamp",
    "first_attribute",
    "flexible_timestamp",
    "has_attributes",
    "is_blank",
    "kpi_label",
    "matches_category",
    "non_blank",
    "normalize_key",
    "trim_spaces",
    "try_decimal_double",
    "try_number",
    "try_timestamp",
    "with_default",
]
