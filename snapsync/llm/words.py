"""Words of many texts at once, as numbers: each distinct word is looked at once a batch."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapsync.llm.encoding import parts_of


@dataclass
class Words:
    """Distinct words of some texts, the place of each text's words among them, and where each text's begin."""

    distinct: pa.Array
    place: np.ndarray
    bounds: np.ndarray


def words_of(texts: pa.Array, part_bytes: int = 8 << 20) -> Iterator[Words]:
    """Cut texts at ASCII white space, with A to Z in lower case; null counts as empty.

    White space at the beginning or end, and an empty text, give an empty word.
    """
    for part in parts_of(pc.fill_null(texts, ""), part_bytes):
        yield split(pc.ascii_lower(part))


def split(texts: pa.Array) -> Words:
    """The words of texts as they are written."""
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return Words(coded.dictionary, coded.indices.to_numpy(), bounds - bounds[0])
