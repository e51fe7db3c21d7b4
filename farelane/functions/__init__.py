"""Scalar column expressions. Every function returns a ``Column`` built from
Spark's built-in functions, so it runs inside whole-stage code generation on
batch and streaming DataFrames alike."""

from farelane.functions.scalar import (
    PAYMENT_LABELS,
    digits_to_long,
    korean_amount,
    local_time_text,
    payment_label,
    ratio,
    square,
    weekday_name,
    weekday_order,
    words_single_space,
    words_whitespace,
)

__all__ = [
    "PAYMENT_LABELS",
    "digits_to_long",
    "korean_amount",
    "local_time_text",
    "payment_label",
    "ratio",
    "square",
    "weekday_name",
    "weekday_order",
    "words_single_space",
    "words_whitespace",
]
