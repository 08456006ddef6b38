"""Result lists of many searches, without a row for every pair of a search and a film.

Films are dealt into blocks, and a task looks up many searches in one block. There a text is found by
its rarest three characters, and a search by the shortest of its terms' lists of films. Only counts,
and the films of the pages asked for, leave a block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.operators.ordering import with_range_bucket
from docweave.session import written

# Films whose texts a task holds, films in a block of an ordering, and searches in a chunk, about.
TEXT_FILMS = 1 << 16
BLOCK_FILMS = 1 << 17
CHUNK_LISTS = 1 << 20
# No code point, but of as many bits.
END = 0x110000
BITS = 21


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


class TextIndex:
    """Where any three characters stand in ``texts``, to find those that contain a term."""

    def __init__(self, texts: list[str], owners: np.ndarray):
        ends = np.cumsum([len(t) + 2 for t in texts], dtype=np.int64)
        self.codes = _codes("".join(t + "\0\0" for t in texts))
        self.codes[ends - 1] = self.codes[ends - 2] = END
        self.owner = np.repeat(owners, np.diff(ends, prepend=0))
        grams = self._grams(self.codes)
        self.place = np.argsort(grams, kind="stable")
        self.grams = grams[self.place]

    @staticmethod
    def _grams(codes: np.ndarray) -> np.ndarray:
        return codes[:-2] << 2 * BITS | codes[1:-1] << BITS | codes[2:]

    def owners(self, term: str) -> np.ndarray:
        """The distinct owners of texts that contain ``term``, which has a character at least."""
        codes = _codes(term)
        missing = max(0, 3 - len(codes))
        grams = self._grams(np.append(codes, np.zeros(missing, np.int64)))
        first = np.searchsorted(self.grams, grams)
        last = np.searchsorted(self.grams, grams + (1 << missing * BITS))
        rarest = int(np.argmin(last - first))
        places = self.place[first[rarest]:last[rarest]] - rarest
        places = places[(places >= 0) & (places + len(codes) <= len(self.codes))]
        for i in range(len(codes) if len(codes) > 3 else 0):
            places = places[self.codes[places + i] == codes[i]]
        return np.unique(self.owner[places])


class FilmBlock:
    """Films in their order, ``films(at, tags)``, and for each tag the places of its films."""

    def __init__(self, films: pa.Table):
        tags = films.column("tags").combine_chunks()
        self.order = np.argsort(films.column("at").to_numpy())
        place = np.empty(len(self.order), np.int64)
        place[self.order] = np.arange(len(place))
        places = np.repeat(place, tags.value_lengths().to_numpy(zero_copy_only=False))
        values = tags.flatten().to_numpy(zero_copy_only=False)
        by_tag = np.lexsort((places, values))
        self.places = places[by_tag]
        known, start = np.unique(values[by_tag], return_index=True)
        self.spans = dict(zip(known.tolist(), zip(start.tolist(), [*start[1:].tolist(), len(values)])))

    def matches(self, tags: list[int]) -> np.ndarray:
        """The places of films with all of ``tags``, in order."""
        if not tags:
            return np.arange(len(self.order))
        spans = sorted((self.spans.get(t, (0, 0)) for t in tags), key=lambda s: s[1] - s[0])
        found = self.places[slice(*spans[0])]
        for span in spans[1:]:
            if not len(found):
                break
            other = self.places[slice(*span)]
            found = found[other[np.minimum(np.searchsorted(other, found), len(other) - 1)] == found]
        return found


def _tag_films(key, films, terms):
    texts = films.column("values").combine_chunks()
    lengths = texts.value_lengths().to_numpy(zero_copy_only=False)
    pairs = [np.zeros((2, 0), np.int64)]
    if lengths.sum() and terms.num_rows:
        index = TextIndex(texts.flatten().to_pylist(), np.repeat(np.arange(len(lengths)), lengths))
        for term, number in zip(terms.column("term").to_pylist(), terms.column("number").to_pylist()):
            owners = index.owners(term)
            pairs.append(np.stack([owners, np.full(len(owners), number)]))
    owners, numbers = np.concatenate(pairs, axis=1)
    starts = np.searchsorted(np.sort(owners), np.arange(films.num_rows + 1))
    tags = pa.ListArray.from_arrays(pa.array(starts, pa.int32()),
                                    pa.array(numbers[np.argsort(owners, kind="stable")], pa.int64()))
    return pa.table({"id": films.column("id"), "tags": tags})


def _count_matches(key, films, lists):
    block = FilmBlock(films)
    counts = np.array([len(block.matches(t)) for t in lists.column("tags").to_pylist()], np.int64)
    some = counts > 0
    return pa.table({"list": lists.column("list").to_numpy()[some],
                     "block": lists.column("block").to_numpy()[some], "count": counts[some]})


def _page_films(key, films, pages):
    block, ids = FilmBlock(films), films.column("id").combine_chunks()
    found = [block.matches(t)[a:b] for t, a, b in zip(*[
        pages.column(c).to_pylist() for c in ("tags", "first", "last")])]
    ends = np.cumsum([0, *map(len, found)])
    rows = block.order[np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64)]
    return pages.select(["list", "page_no", "block"]).append_column(
        "ids", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.take(pa.array(rows))))


def _parts(rows: int, most: int) -> int:
    return max(1, math.ceil(rows / most))


def _copies(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))


def film_tags(texts: DataFrame, terms: DataFrame, films: int) -> DataFrame:
    """``(id, tags)``: for each row of ``texts(id, values)``, about ``films`` of them, the ``number``
    of every one of ``terms(term, number)`` that one of its values contains, whatever the case.
    Terms are in upper case; every part of the films gets a copy of them."""
    parts = max(_parts(films, TEXT_FILMS), texts.sparkSession.sparkContext.defaultParallelism)
    values = F.transform(F.filter("values", lambda v: v.isNotNull()), F.upper)
    left = texts.select("id", values.alias("values"),
                        F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    right = terms.withColumn("part", _copies(parts))
    return left.groupBy("part").cogroup(right.groupBy("part")).applyInArrow(
        _tag_films, "id string, tags array<bigint>")


class ResultLists:
    """The lists ``lists(list, order_key, tags)`` of films with all tags, in an order each.

    ``films(order_key, id, tags)`` has every film once for each ``order_key``, ``rows`` in all, and
    is sorted by ``order``, which begins with that key.
    """

    def __init__(self, films: DataFrame, order: list[Column], rows: int, lists: DataFrame):
        parallelism = films.sparkSession.sparkContext.defaultParallelism
        blocks = max(_parts(rows, BLOCK_FILMS), parallelism)
        self.films = written(
            with_range_bucket(films, order, "block", blocks).sortWithinPartitions(*order)
            .select("order_key", "block", F.monotonically_increasing_id().alias("at"), "id", "tags"),
            "ordered-films")
        self.lists = lists
        self.chunks = _parts(lists.count(), CHUNK_LISTS)

    def _in_blocks(self, lists: DataFrame, columns: list[str], find, schema: str) -> DataFrame:
        keys = ["order_key", "block", "chunk"]
        films = self.films.select("order_key", "block", "at", "tags", *columns,
                                  _copies(self.chunks).alias("chunk"))
        lists = lists.withColumn("chunk", F.pmod(F.xxhash64("list"), F.lit(self.chunks)))
        return films.groupBy(*keys).cogroup(lists.groupBy(*keys)).applyInArrow(find, schema)

    def counts(self) -> DataFrame:
        """``(list, block, count)``: the films of each list in each block that has any."""
        # A row for each ordering in a block.
        blocks = written(self.films.select("order_key", "block").distinct(), "blocks")
        return self._in_blocks(self.lists.join(F.broadcast(blocks), "order_key"), [], _count_matches,
                               "list bigint, block int, count bigint")

    def pages(self, counts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
        """``(list, page_no, film_ids)`` of the pages ``wanted(list, page_no)``."""
        before = Window.partitionBy("list").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        end = F.col("page_no") * size - F.col("before")
        parts = (counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
                 .join(wanted, "list").where((end > 0) & (end - size < F.col("count")))
                 .select("list", "page_no", "block", F.greatest(end - size, F.lit(0)).alias("first"),
                         F.least(end, "count").alias("last")).join(self.lists, "list"))
        found = self._in_blocks(parts, ["id"], _page_films,
                                "list bigint, page_no bigint, block int, ids array<string>")
        return found.groupBy("list", "page_no").agg(F.flatten(F.transform(
            F.array_sort(F.collect_list(F.struct("block", "ids"))), lambda b: b["ids"])).alias("film_ids"))
