"""Reversible escaping of arbitrary strings into filesystem-safe names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_replace,
    translate,
    url_decode,
    url_encode,
    when,
)

_EMPTY_PLACEHOLDER = "~"


def escape_name(text: Column) -> Column:
    """URL-encode a string, using ``~`` instead of ``%`` to prevent double escaping by Spark."""
    # Spark also escapes asterisks, and ignores paths that start with ``_`` or a dot.
    encoded = url_encode(text)
    for pattern, replacement in ((r"\*", "%2A"), (r"\A_", "%5F"), (r"\A\.", "%2E")):
        encoded = regexp_replace(encoded, pattern, replacement)
    return when(text == "", _EMPTY_PLACEHOLDER).otherwise(translate(encoded, "%", "~"))


def unescape_name(name: Column) -> Column:
    """Decode a name produced by ``escape_name`` back to the original string."""
    return when(name == _EMPTY_PLACEHOLDER, "").otherwise(
        url_decode(translate(name, "~", "%"))
    )
