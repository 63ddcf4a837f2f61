"""Column expressions shared by the sources and operators (all JVM built-ins)."""

from linkrank.functions.text import (
    ASCII_WHITESPACE,
    ascii_lower,
    crawl_day,
    java_number_text,
    report_line,
    url_host,
    utc_date,
)

__all__ = [
    "ASCII_WHITESPACE",
    "ascii_lower",
    "crawl_day",
    "java_number_text",
    "report_line",
    "url_host",
    "utc_date",
]
