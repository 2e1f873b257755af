"""Column-to-column functions: the derived values the reports group and average on."""

from cinelens.functions.derived import (
    decade_bucket,
    decade_label,
    film_document,
    format_one_decimal,
    language_count,
    one_decimal_value,
    payback_index,
    payback_ratio,
    rating_bucket,
    rating_label,
    roi_pct,
    scale_measure,
)

__all__ = [
    "decade_bucket",
    "decade_label",
    "film_document",
    "format_one_decimal",
    "language_count",
    "one_decimal_value",
    "payback_index",
    "payback_ratio",
    "rating_bucket",
    "rating_label",
    "roi_pct",
    "scale_measure",
]
