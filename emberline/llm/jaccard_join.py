"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Each document gets PartEnum signatures, and keeps the rarest of them that still guarantee a meeting with every
   similar document. Documents with equal sets go on as one.
2. Each signature elects a *host*, its most typical holder. The other holders of a host's signatures are its *guests*,
   so every similar pair is a host and a guest, or two guests of one host.
3. Every guest is compared with its host. Guests that are similar to it are already connected with each other, which
   settles a group of near copies in linear time.
4. The other guests are compared with all guests of their host, in tiles of bounded size, by one matrix product for
   each tile. Only links leave a tile. This step is quadratic in the guests that are nearly, but not quite, similar.

Sets hold 64-bit hashes of the shingles. No signature, guest or link is dropped by count.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from functools import cached_property, partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from emberline.llm import arrays
from emberline.llm.blocks import (
    BLOCK_BITS,
    ROW_BITS,
    Block,
    BlockedCorpus,
    decode_key_counts,
)
from emberline.llm.components import connected_components, spanning_forest_edges
from emberline.llm.frames import checkpoint_to_storage, with_group_aggregates
from emberline.llm.partenum import Signatures, build_shingle_sets
from emberline.llm.texts import TextBatch
from emberline.session import get_shuffle_partitions, unique_name

Counts = TypeVar("Counts", Column, np.ndarray)

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SET_DDL = """node long, doc_id long, row_key string, n_shingles long, digest_high long, digest_low long,
    may_link boolean, signatures array<long>, shingles array<long>"""
# A set weighs its size plus this, which also bounds the number of small sets in a tile.
_SET_WEIGHT = 256
_MIN_CHUNK_WEIGHT = 1 << 15
_MATRIX_COLUMNS = 2048


class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a similarity of ``threshold`` or more.

    Words end at ASCII white space, and A to Z are lower-cased. A text with too few words has them all as its one
    shingle. A null or blank text has an empty set and links with nothing. Every input row is a document of its own,
    also where ids or whole rows repeat. ``block_bytes`` and ``tile_weight`` shape the work but not the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_bytes: int = 4 << 20,
        tile_weight: int = 1 << 18,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and the threshold above 0 and at most 1"
            )
        self._threshold = ratio = Fraction(threshold).limit_denominator(10**6)
        self._docs, self._tile_weight = docs, tile_weight

        def signatures_of(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
            signatures = Signatures.of(*build_shingle_sets(texts, shingle_words), ratio)
            return signatures.keys, signatures.rows()

        corpus = BlockedCorpus(docs, block_bytes)
        describe = partial(_build_set_records, shingle_words, ratio)
        self._sets = checkpoint_to_storage(
            corpus.deliver(corpus.count_keys(signatures_of), describe, _SET_DDL)
        )
        corpus.discard()
        self._guests = checkpoint_to_storage(
            self._compare_with_hosts(checkpoint_to_storage(self._seat_guests()))
        )

    def components(self) -> DataFrame:
        """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for each input row.

        ``component_id`` is null only where all the ids of a component are.
        """
        named = with_group_aggregates(
            self._with_roots(self._classes()),
            ["root"],
            F.min("first").alias("component_id"),
        )
        return self._sets.join(named, _DIGEST_COLUMNS).select(
            "doc_id", "n_shingles", "component_id"
        )

    def survivors(self) -> DataFrame:
        """The input with one row of each component, the one with the smallest id. Null ids come last.

        Of rows with the same id and text one stays, even if the text is blank.
        """
        precedence = struct(col("doc_id").isNull(), "doc_id", "row_key")
        firsts = (
            self._with_roots(self._classes(precedence))
            .groupBy("root")
            .agg(F.min("first").alias("first"))
        )
        key = unique_name("row_key")
        content = [
            coalesce(col(name).cast("string"), lit("")) for name in ("doc_id", "text")
        ]
        rows = self._docs.withColumn(key, md5(concat_ws(":", *content))).dropDuplicates(
            [key]
        )
        return rows.join(
            firsts.select(col("first.row_key").alias(key)), key, "left_semi"
        ).drop(key)

    def members(self) -> DataFrame:
        """``doc_id`` and ``class_id``, the smallest id with the very same set, for each input row."""
        return with_group_aggregates(
            self._sets, _DIGEST_COLUMNS, F.min("doc_id").alias("class_id")
        ).select("doc_id", "class_id")

    def pairs(self) -> DataFrame:
        """Every link between two different sets, once, as their ``class_id`` values ``left_id`` and ``right_id``."""
        links = (
            self._host_links()
            .union(self._guest_links(lit(False), spanning=False))
            .distinct()
        )
        for end in ("left", "right"):
            links = links.join(
                self._classes().select("node", "first").toDF(end, f"{end}_class"), end
            )
        ends = sort_array(array("left_class", "right_class"))
        return links.select(ends[0].alias("left_id"), ends[1].alias("right_id"))

    def _classes(self, order: Column | str = "doc_id") -> DataFrame:
        """One row for each distinct set, with the node that stands for it and its ``first`` document by ``order``."""
        return self._sets.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("node").alias("node"), F.min(order).alias("first")
        )

    def _with_roots(self, classes: DataFrame) -> DataFrame:
        return classes.join(self._roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )

    @cached_property
    def _roots(self) -> DataFrame:
        return connected_components(
            self._host_links().union(self._guest_links(col("is_close"), spanning=True))
        )

    def _shingles(self, node: str, name: str) -> DataFrame:
        """Never broadcast: the sets of near copies compress so well that the size of their files is no bound."""
        return (
            self._sets.filter("may_link")
            .select("node", "shingles")
            .toDF(node, name)
            .hint("merge")
        )

    def _seat_guests(self) -> DataFrame:
        distinct = self._sets.filter("may_link").groupBy(*_DIGEST_COLUMNS)
        distinct = distinct.agg(
            F.min("node").alias("node"), F.first("signatures").alias("signatures")
        )
        postings = distinct.select("node", explode("signatures").alias("signature"))
        elected = with_group_aggregates(
            postings, ["signature"], F.min("node").alias("host")
        )
        return elected.filter("node != host").select("host", "node").distinct()

    def _compare_with_hosts(self, guests: DataFrame) -> DataFrame:
        paired = guests.join(self._shingles("node", "own"), "node").join(
            self._shingles("host", "hosts"), "host"
        )
        sizes = [
            size(shingles).cast("long")
            for shingles in (array_intersect("own", "hosts"), "own", "hosts")
        ]
        is_close = _meets_threshold(*sizes, self._threshold)
        return paired.select(
            "host",
            "node",
            (size("own") + _SET_WEIGHT).alias("weight"),
            is_close.alias("is_close"),
        )

    def _host_links(self) -> DataFrame:
        return self._guests.filter("is_close").select(
            col("host").alias("left"), col("node").alias("right")
        )

    def _guest_links(self, is_settled: Column, spanning: bool) -> DataFrame:
        """Links between guests of one host, unless both are settled. The unsettled ones fill the first chunks."""

        def chunks(condition: Column) -> Column:
            return ceil(
                F.sum(when(condition, col("weight")).otherwise(0)) / chunk_weight
            )

        def compare(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile, threshold, spanning)

        threshold = self._threshold
        partitions = get_shuffle_partitions(self._guests.sparkSession)
        # Large tiles copy each set less often, but none should be more than a partition's share of the work.
        share = (self._guests.agg(F.sum("weight")).first()[0] or 0) // partitions
        chunk_weight = min(self._tile_weight, max(share, _MIN_CHUNK_WEIGHT))
        sizes = (
            chunks(~is_settled).alias("open"),
            chunks(is_settled).alias("settled"),
            F.count("*").alias("guests"),
        )
        guests = with_group_aggregates(self._guests, ["host"], *sizes).filter(
            "open > 0 AND guests > 1"
        )
        draw = xxhash64("node")
        chunk = when(is_settled, col("open") + pmod(draw, "settled")).otherwise(
            pmod(draw, "open")
        )
        partners = when(is_settled, col("open")).otherwise(col("open") + col("settled"))
        other = explode(sequence(lit(0), partners - 1))
        loaded = guests.join(self._shingles("node", "shingles"), "node")
        copies = loaded.select(
            "host", "node", "shingles", chunk.alias("chunk"), other.alias("other")
        )
        tiles = copies.withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
        return tiles.groupBy("host", "low", "high").applyInArrow(
            compare, "left long, right long"
        )


def _meets_threshold(
    common: Counts, left_size: Counts, right_size: Counts, threshold: Fraction
) -> Counts:
    """The threshold test in whole numbers, for columns and arrays alike."""
    return (
        common * (threshold.denominator + threshold.numerator)
        >= (left_size + right_size) * threshold.numerator
    )


def _build_set_records(
    shingle_words: int, threshold: Fraction, block: Block, tallies: pa.Table
) -> pa.Table:
    """One row for each document. Signatures and shingles are kept only for the first copy of a set that may link."""
    values, offsets = build_shingle_sets(block.texts, shingle_words)
    signatures = Signatures.of(values, offsets, threshold)
    counts = decode_key_counts(signatures.keys, tallies)
    key_rows = signatures.rows()
    sizes = np.diff(offsets)

    # The high bits of a node number put sets with widely shared signatures first, so that those become the hosts.
    keys_each = np.maximum(np.bincount(key_rows, minlength=len(sizes)), 1)
    doublings = np.bincount(key_rows, np.log2(counts), len(sizes)) / keys_each
    oddness = 1023 - np.minimum(32 * doublings, 1023).astype(np.int64)
    nodes = (oddness << BLOCK_BITS | block.number) << ROW_BITS | np.arange(len(sizes))
    high = arrays.row_sums(values, offsets).view(np.int64)
    low = np.where(
        sizes > 0, arrays.row_sums(arrays.mix64(values), offsets).view(np.int64), nodes
    )

    is_first = np.zeros(len(sizes), bool)
    is_first[np.unique(np.column_stack([high, low]), axis=0, return_index=True)[1]] = (
        True
    )
    chosen = signatures.to_join_on(counts)
    chosen = chosen[is_first[key_rows[chosen]]]
    postings = np.bincount(key_rows[chosen], minlength=len(sizes))
    may_link = postings > 0
    return pa.table(
        {
            "node": nodes,
            "doc_id": block.id_column(),
            "row_key": _compute_row_keys(block),
            "n_shingles": sizes,
            "digest_high": high,
            "digest_low": low,
            "may_link": may_link,
            "signatures": arrays.to_list_array(
                signatures.keys[chosen].view(np.int64),
                arrays.lengths_to_offsets(postings),
            ),
            "shingles": arrays.to_list_array(
                values[np.repeat(may_link, sizes)].view(np.int64),
                arrays.lengths_to_offsets(sizes * may_link),
            ),
        }
    )


def _compute_row_keys(block: Block) -> list[str]:
    """Digests of id and text, by which ``survivors`` finds the input rows again."""
    labels = [
        b":" if doc_id is None else b"%d:" % doc_id
        for doc_id in block.id_column().to_pylist()
    ]
    return [
        hashlib.md5(label + text).hexdigest()
        for label, text in zip(labels, block.texts.column().to_pylist())
    ]


def _find_tile_edges(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    sides = [tile.filter(pc.equal(tile["chunk"], tile[end])) for end in ("low", "high")]
    left, right = (arrays.flatten(side["shingles"]) for side in sides)
    is_diagonal = tile["low"][0] == tile["high"][0]
    common = _intersection_sizes(left, right, is_diagonal)
    linked = _meets_threshold(
        common, np.diff(left[1])[:, None], np.diff(right[1])[None, :], threshold
    )
    places = np.nonzero(np.triu(linked, 1) if is_diagonal else linked)
    ends = np.sort(
        [side["node"].to_numpy()[place] for side, place in zip(sides, places)], axis=0
    )
    return pa.table(
        list(spanning_forest_edges(*ends) if spanning else ends), ["left", "right"]
    )


def _intersection_sizes(
    left: tuple[np.ndarray, np.ndarray],
    right: tuple[np.ndarray, np.ndarray],
    is_diagonal: bool,
) -> np.ndarray:
    """For all pairs of different sets, as products of 0/1 matrices over the elements that two of them hold."""
    elements, holders = np.unique(left[0], return_counts=True)
    elements = (
        elements[holders > 1] if is_diagonal else np.intersect1d(elements, right[0])
    )
    sides = []
    for values, offsets in (left, right):
        held = np.flatnonzero(np.isin(values, elements))
        sides.append(
            (
                len(offsets) - 1,
                arrays.offsets_to_row_indices(offsets)[held],
                np.searchsorted(elements, values[held]),
            )
        )
    common = np.zeros((sides[0][0], sides[1][0]), np.int64)
    for first in range(0, len(elements), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(elements) - first)
        matrices = [np.zeros((count, width), np.float32) for count, _, _ in sides]
        for matrix, (_, rows, columns) in zip(matrices, sides):
            inside = (columns >= first) & (columns < first + width)
            matrix[rows[inside], columns[inside] - first] = 1
        common += (matrices[0] @ matrices[1].T).astype(np.int64)
    return common
