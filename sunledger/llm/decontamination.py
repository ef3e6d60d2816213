"""Finding benchmark items in documents, small edits included."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, functions as F

from sunledger.llm.storage import located, stored

ARROW_LEAKS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int64())])


def plain(text: str | None) -> str:
    """The text in lower case with single blanks for white space."""
    return " ".join((text or "").lower().split())


class Item(NamedTuple):
    item_id: int
    text: str
    budget: int
    whole_words: bool = False

    def pieces(self) -> Iterator[tuple[int, str]]:
        """One piece more than edits allowed, so that one of them is intact."""
        n, size = self.budget + 1, len(self.text)
        edges = [size * i // n for i in range(n + 1)]
        return ((a, self.text[a:b]) for a, b in zip(edges, edges[1:]))


def least_edits(pattern: str, text: str) -> int:
    """The least edits that turn the pattern into any part of the text.

    A column of the edit table is held as two bit vectors, of the rows where
    it rises and where it falls, and moves on by whole-vector operations.
    """
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    every, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down = every, 0
    edits = least = len(pattern)
    for char in text:
        equal = places.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | ~(diagonal | up) & every
        right_down = up & diagonal
        if right_up & last:
            edits += 1
        elif right_down & last:
            edits -= 1
            least = min(least, edits)
        right_up = right_up << 1 & every
        right_down = right_down << 1 & every
        up = right_down | ~(diagonal | right_up) & every
        down = right_up & diagonal
    return least


def _word_edge(text: str, at: int) -> bool:
    """Whether no word goes on across this place in the text."""
    return not (text[max(0, at - 1):at].isalnum() and text[at:at + 1].isalnum())


class ItemIndex:
    """Finds in a text the pieces of all items at once, then measures what lies around them."""

    def __init__(self, items: tuple[Item, ...]):
        self._items = items
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            for at, piece in item.pieces():
                pieces.setdefault(piece, []).append((number, at))
        self._pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self._pieces.add_word(piece, (len(piece), uses))
        self._pieces.make_automaton()

    def leaks(self, text: str) -> list[tuple[int, int]]:
        """The ids of all items within their edit budget of a part of the text, and their distances."""
        if not len(self._pieces):
            return []
        found: dict[int, int] = {}
        measured: dict[int, range] = {}
        for end, (length, uses) in self._pieces.iter(text):
            for number, at in uses:
                item = self._items[number]  # items may share an id
                start = end + 1 - length - at
                if found.get(number) == 0 or start in measured.get(number, ()):
                    continue
                if item.whole_words and not (_word_edge(text, start) and _word_edge(text, end + 1)):
                    continue
                if text.startswith(item.text, max(0, start)):
                    found[number] = 0
                    continue
                # Starts up to twice the budget further on lie in the same stretch.
                starts = range(start, start + 2 * item.budget + 1)
                stretch = text[max(0, start - item.budget): starts[-1] + len(item.text) + item.budget]
                distance = least_edits(item.text, stretch)
                measured[number] = starts
                if distance <= item.budget:
                    found[number] = min(distance, found.get(number, distance))
        return [(self._items[number].item_id, distance) for number, distance in found.items()]


@lru_cache(maxsize=2)
def _index(path: str, error_rate: float, min_chars: int) -> ItemIndex:
    """The index of one block of the benchmark."""
    files, place = located(path)
    with files.open_input_file(place) as file:
        block = pq.ParquetFile(file).read(["item_id", "text"])
    items = []
    for item_id, text in zip(*(c.to_pylist() for c in block.columns)):
        short = len(text) < min_chars
        items.append(Item(item_id, text, 0 if short else int(error_rate * len(text)), short))
    return ItemIndex(tuple(items))


def _blocks(items: DataFrame, block_chars: int) -> list[str]:
    """Write the benchmark to shared files of about ``block_chars``, small enough for every machine."""
    def read(batches):
        for batch in batches:
            rows = [(item_id, plain(text)) for item_id, text in zip(*(c.to_pylist() for c in batch.columns))]
            rows = [r for r in rows if r[0] is not None and r[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["item_id", "text"])

    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    texts = stored(texts.mapInArrow(read, "item_id long, text string"), "benchmark-items")
    n_items, size = texts.agg(F.count("*"), F.sum(F.length("text"))).first()
    if not n_items:
        return []
    return stored(texts.repartition(min(n_items, -(-size // block_chars))), "benchmark-blocks").inputFiles()


def benchmark_leaks(docs: DataFrame, items: DataFrame, *, error_rate: float = 0.05, min_chars: int = 20,
                    block_chars: int = 4_000_000) -> DataFrame:
    """Find the documents that contain a benchmark item, edited at most slightly.

    Letter case and white space do not count.  An item may be off by
    ``error_rate`` edits per character.  It is cut into one piece more than
    edits are allowed: wherever it occurs, one piece is intact.  Documents are
    searched for all pieces at once, and around each hit the edit distance
    decides.  Benchmarks beyond ``block_chars`` are searched for in blocks, which
    tasks read from shared storage.

    Returns doc_id, item_id and distance, one row for each document and item,
    with the least distance found.  Items are told apart by their rows, not
    their ids: several texts under one id are all searched for.  Items under ``min_chars`` say little, so
    they must occur without edits and as whole words.  Null and blank texts and
    null ids of items leak nothing.  Repeated documents and items give repeated
    rows.
    """
    def search(path):
        def run(batches):
            index = _index(path, error_rate, min_chars)
            for batch in batches:
                rows = [(doc_id, item_id, distance)
                        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)) if text
                        for item_id, distance in index.leaks(plain(text))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], schema=ARROW_LEAKS)
        return run

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, distance long"
    found = docs.sparkSession.createDataFrame([], schema)
    for path in _blocks(items, block_chars):
        found = found.unionByName(texts.mapInArrow(search(path), schema))
    return found
