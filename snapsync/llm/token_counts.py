"""Count tokens by merging byte pairs, without building the ids.

Each distinct piece of text starts as one symbol a byte, held in a linked list.
A heap gives the adjacent pair of lowest rank; merging it joins two symbols and
offers the new neighbours' pairs. A text's count is its symbols less its merges.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from snapsync.llm.encoding import PLAIN, drops_spaces, offsets_of, parts_of, ship_file, split_words, word_vocabulary
from snapsync.llm.tables import batch, documents_of, tidy

#: Distinct pieces whose counts a worker process remembers, about 120 bytes each.
MOST_PIECES = 1_000_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(shown))
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no adjacent pair has a rank; equal ranks merge from the left."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get(p)) is not None]
    heapq.heapify(heap)
    left = n
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or (symbols[i], symbols[j]) != pair:
            continue
        symbols[i], symbols[j] = symbols[i] + symbols[j], ""
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get(pair := (symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i, pair))
        if (h := before[i]) >= 0 and (r := ranks.get(pair := (symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h, pair))
    return left


class PairCounter:
    """Token counts of texts under a byte-pair vocabulary that ends words and drops white space."""

    def __init__(self, spec_text: str):
        spec = json.loads(spec_text)
        if not drops_spaces(spec):
            raise ValueError("counting needs a byte-pair vocabulary that ends words and drops white space")
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"])
        self.ranks = {m: r for r, m in enumerate(merges)}
        self.suffix, self.symbols = spec["model"]["end_of_word_suffix"], byte_symbols()
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(self.pattern.replace(r"\s", r"\p{White_Space}"))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.known: dict[str, int] = {"": 0}

    def count_piece(self, piece: str) -> int:
        if (n := self.known.get(piece)) is None:
            symbols = [self.symbols[b] for b in piece.encode()]
            symbols[-1] += self.suffix
            n = self.known[piece] = merged_length(symbols, self.ranks)
        return n

    def count_odd(self, word: str) -> int:
        """Count a word with special strings, or with characters that depend on their neighbours."""
        n = len(self.specials.findall(word))
        for part in self.specials.split(word):
            lower = "".join(c.lower() for c in unicodedata.normalize("NFC", part))
            n += sum(map(self.count_piece, self.pieces.findall(lower)))
        return n

    def count(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The number of tokens of each text, in parts; null counts as empty."""
        for part in parts_of(pc.fill_null(texts, "")):
            if len(self.known) > MOST_PIECES:
                self.known = {"": 0}
            lists = pc.ascii_split_whitespace(part)
            coded = lists.flatten().dictionary_encode()
            words = coded.dictionary
            plain = pc.match_substring_regex(words, PLAIN)
            for s in self.special:
                plain = pc.and_not(plain, pc.match_substring(words, s))
            is_plain, of_word = plain.to_numpy(zero_copy_only=False), np.zeros(len(words), np.int64)
            pieces, sizes = split_words(words.filter(plain), self.pattern)
            piece = pieces.dictionary_encode()
            of_piece = np.array([self.count_piece(p) for p in piece.dictionary.to_pylist()], np.int64)
            of_word[is_plain] = np.diff(offsets_of(of_piece[piece.indices.to_numpy()])[offsets_of(sizes)])
            of_word[~is_plain] = [self.count_odd(w) for w in words.filter(pc.invert(plain)).to_pylist()]
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            yield np.diff(offsets_of(of_word[coded.indices.to_numpy()])[bounds])


@functools.lru_cache(maxsize=2)
def counter(spec_text: str) -> PairCounter:
    """The worker process's counter, kept between tasks."""
    return PairCounter(spec_text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on the driver. A null
    or empty text has no bytes and no tokens. Other columns are left out; repeated
    rows are counted each; an empty table gives an empty result.
    """
    spec = ship_file(docs.sparkSession, tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = np.concatenate([np.zeros(0, np.int64), *counter(spec.value).count(b["text"])])
            yield batch(schema, doc_id=b["doc_id"], n_bytes=b["n_bytes"], n_tokens=counts)

    sized = docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (sized.mapInArrow(tidy(run), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the word vocabulary in ``$TOKENIZER_DIR``."""
    return count_tokens(documents_of(spark, tables_dir), word_vocabulary())
