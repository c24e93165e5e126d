"""Column expressions shared by the back-office operators; all run inside the JVM."""

from labspark.functions.codes import collector_code, padded, parse_collector_code
from labspark.functions.files import file_kind, file_name
from labspark.functions.geo import haversine_km
from labspark.functions.money import suggested_incentive, to_money, to_paise
from labspark.functions.text import (
    ascii_lower,
    blank_to,
    equals_ascii_ci,
    first_word,
    join_tests,
    like_contains,
    normalized_mobile,
    payment_class,
    phone_key,
    split_tests,
    uri_component,
)
from labspark.functions.times import epoch_seconds

__all__ = [
    "ascii_lower", "blank_to", "collector_code", "epoch_seconds", "equals_ascii_ci", "file_kind",
    "file_name", "first_word", "haversine_km", "join_tests", "like_contains", "normalized_mobile",
    "padded", "parse_collector_code", "payment_class", "phone_key", "split_tests",
    "suggested_incentive", "to_money", "to_paise", "uri_component",
]
