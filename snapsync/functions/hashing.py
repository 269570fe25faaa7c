"""Pseudonyms, file checksums and deterministic surrogate keys as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(value: Column | str, salt: str, bits: int = 512) -> Column:
    """Lower-case hex SHA-2 of the UTF-8 salt immediately followed by the value.

    NULL stays NULL. ``bits`` is 224, 256, 384 or 512.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.sha2(F.concat(F.lit(salt), v), bits)


def file_md5(content: Column | str) -> Column:
    """Lower-case hex MD5 of raw bytes (an empty file gives d41d8cd9...)."""
    c = F.col(content) if isinstance(content, str) else content
    return F.md5(c)


def uuid_text(*parts: Column) -> Column:
    """A deterministic UUID-shaped key: MD5 of the parts joined by ':' as 8-4-4-4-12.

    Unlike ``uuid()`` it is the same on a task retry and on a re-run of the same
    job, so a change log and its report always agree on new keys.
    """
    h = F.md5(F.concat_ws(":", *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def packed(value: Column | str) -> Column:
    """A text as bytes if it is lower-case hex, which take half the space when rows are moved; others stay text."""
    v = F.col(value) if isinstance(value, str) else value
    is_hex = v.rlike("^([0-9a-f]{2})+$") & ~v.endswith("\n")
    return F.struct(F.when(is_hex, F.unhex(v)).alias("raw"), F.when(~is_hex, v).alias("text"))


def unpacked(value: Column | str) -> Column:
    """The text of a ``packed`` value."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.lower(F.hex(v["raw"])), v["text"])
