"""Exact Jaccard similarity self-join on word shingles, using set relations to share computation.

Follows Wang et al., "Leveraging Set Relations in Exact Set Similarity Join", on top of prefix filtering:

1. Deduplicate identical sets, and prune sets with too many exclusive shingles to match any other set.
2. Sort each remaining set's shingles by ascending frequency. Each set with enough shared shingles selects a *leader*
   among the sets whose prefix overlaps its own, and is delta-encoded against that leader. Sets that are similar to the
   leader form one *family*, and the rest form another.
3. Build inverted lists from prefix shingles to families. Each list is split into blocks by set size, and each block is
   sorted by position, so a block scan can stop at the first entry that fails the position filter.
4. For each candidate pair of families, compute the leaders' overlap once and derive all other overlaps from the deltas.

Family members that are similar to their leader are connected through it, so a cluster of near-duplicates takes linear
work regardless of its size. Families that must be compared are processed in chunks of bounded size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stallhouse.llm.batches import iter_batch_rows, map_to_longs
from stallhouse.llm.expressions import (
    TEXT_KEY,
    index_array,
    text_or_empty,
    with_text_key,
)
from stallhouse.llm.shingles import (
    SET_KEY,
    count_exclusive_shingles,
    set_signatures,
    shingle_arrays,
)
from stallhouse.llm.storage import stored
from stallhouse.operators.components import connected_components
from stallhouse.operators.joins import broadcast_if_few, skew_join
from stallhouse.operators.ranking import top_n_per_group

_PART_DIFFERENCES = 1 << 17
_MATRIX_COLUMNS = 4096
_PAIR = ["family", "parts", "other_family", "other_parts"]


class JaccardJoin:
    """Match documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    A document's set holds the distinct ``width``-word shingles of its full text, split on ASCII whitespace with A-Z
    lowercased. A text with fewer words yields a single shingle. Null, empty and blank texts have an empty set and never
    match. Every row is processed using its own text, including duplicate rows and rows with a null or duplicate id.
    Other columns are ignored, and empty input gives empty results. ``part_size`` and ``segment_size`` limit the work
    per task and do not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        part_size: int = 256,
        segment_size: int = 1024,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 0 and at most 100"
            )
        self._docs = docs
        self._percent = percent
        self._segment_size = segment_size
        # Probing more than the maximum allowed fraction of exclusive shingles detects nearly all unrelated sets.
        probe_rate = (114 - percent) / 100
        self._signatures = stored(
            set_signatures(docs, width, probe_rate), "set-signatures"
        )
        self._sets = self._distinct_sets(width, probe_rate)
        self._nodes = self._possible_partners()
        self._ordered = self._rarest_first(width)
        self._members = self._families(part_size)

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's smallest id, if any)."""
        component_id = when(col("size") > 0, col("first.doc_id")).otherwise(
            col("doc_id")
        )
        return self._with_first_of_component(self._signatures).select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )

    def one_per_component(self) -> DataFrame:
        """Deduplicate documents, keeping the full row with the smallest id per component and all rows without words."""
        representatives = self._with_first_of_component(
            self._sets.select(*SET_KEY)
        ).select("first.*")
        has_words = text_or_empty().rlike(r"[^\x20\x09-\x0D]")
        keyed_docs = with_text_key(
            self._docs.filter(has_words).select(struct("*").alias("row"), "text")
        ).drop("text")
        deduped = top_n_per_group(keyed_docs, TEXT_KEY, [asc_nulls_last("row.doc_id")])
        result = deduped.join(
            stored(representatives.select(*TEXT_KEY).distinct(), "kept-texts"),
            list(TEXT_KEY),
            "semi",
        )
        return result.select("row.*").union(self._docs.filter(~has_words))

    def links(self) -> DataFrame:
        """Return every matching pair of distinct sets with its ``similarity``, identifying each set by its smallest id.

        Unlike ``components``, the output is quadratic in the size of a near-duplicate cluster.
        """
        percent = self._percent

        def find_similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for left, right in _iter_chunk_pairs(batches):
                overlaps, unions = _intersection_and_union_sizes(left, right)
                for row, column in zip(*np.nonzero(100 * overlaps >= percent * unions)):
                    if row < column or left.nodes[0] != right.nodes[0]:
                        yield left.nodes[row], right.nodes[column], overlaps[
                            row, column
                        ], unions[row, column]

        pairs = map_to_longs(
            self._candidates(within_families=True),
            find_similar_pairs,
            ["node", "other", "overlap", "union"],
        )
        for node_col in ("node", "other"):
            pairs = skew_join(
                pairs,
                self._nodes.select("node", "first").toDF(node_col, f"first_{node_col}"),
                node_col,
            )
        return pairs.select(
            least("first_node", "first_other")["doc_id"].alias("doc_id"),
            greatest("first_node", "first_other")["doc_id"].alias("other_id"),
            (col("overlap") / col("union")).alias("similarity"),
        )

    def _distinct_sets(self, width: int, probe_rate: float) -> DataFrame:
        first = F.min(
            struct(isnull("doc_id").alias("no_id"), "doc_id", *TEXT_KEY)
        ).alias("first")
        sets = self._signatures.groupBy(*SET_KEY).agg(
            first, *[F.max(name).alias(name) for name in ("size", "probed")]
        )
        counts = count_exclusive_shingles(
            self._docs,
            width,
            probe_rate,
            self._signatures.agg(F.sum("probed")).first()[0] or 0,
        )
        return stored(
            sets.join(counts, list(SET_KEY), "left").fillna({"own": 0}), "sets"
        )

    def _possible_partners(self) -> DataFrame:
        """Prune sets that cannot match and number the rest by exclusive shingle ratio, lowest (best leader) first."""
        size, n_exclusive = col("size"), col("own")
        candidates = self._sets.filter(
            (size > 0) & (100 * (size - n_exclusive) >= self._percent * size)
        )
        ranked = candidates.orderBy(n_exclusive / size, *SET_KEY).select(
            *SET_KEY, "first"
        )
        return stored(
            ranked.withColumn("node", monotonically_increasing_id()), "set-nodes"
        )

    def _rarest_first(self, width: int) -> DataFrame:
        """Sort each set's shared shingles by ascending frequency. Exclusive shingles only count towards ``size``."""
        node_keys = broadcast_if_few(
            self._nodes.select("node", *[f"first.{name}" for name in TEXT_KEY])
        )
        texts = skew_join(with_text_key(self._docs.select("text")), node_keys, TEXT_KEY)
        sets = stored(
            shingle_arrays(texts, width).dropDuplicates(["node"]), "shingle-sets"
        )
        entries = sets.withColumn("size", F.size("shingles").cast("long"))
        entries = entries.select("node", "size", explode("shingles").alias("shingle"))
        frequencies = entries.groupBy("shingle").agg(count("*").alias("frequency"))
        shared = sort_array(collect_list(struct("frequency", "shingle"))).alias(
            "shared"
        )
        ordered = (
            skew_join(entries, frequencies.filter("frequency > 1"), "shingle")
            .groupBy("node", "size")
            .agg(shared)
        )
        ordered = ordered.filter(self._prefix_length() > 0)
        return stored(
            ordered.select("node", "size", col("shared.shingle").alias("shared")),
            "ordered-sets",
        )

    def _prefix_length(self) -> Column:
        """Return the length of the ``shared`` prefix that any matching set must overlap."""
        return (
            F.size("shared") - expr(f"({self._percent} * size + 99) DIV 100") + 1
        ).cast("int")

    def _with_leaders(self) -> DataFrame:
        """Add a ``leader`` to each ordered set. Only ordered sets qualify, as a family needs its leader's shingles."""
        prefixes = self._ordered.select(
            "node",
            explode(F.slice("shared", 1, self._prefix_length())).alias("shingle"),
        )
        min_nodes = prefixes.groupBy("shingle").agg(F.min("node").alias("best"))
        leaders = (
            skew_join(prefixes, min_nodes, "shingle")
            .groupBy("node")
            .agg(F.min("best").alias("leader"))
        )
        return self._ordered.hint("merge").join(
            broadcast_if_few(stored(leaders, "set-leaders")), "node"
        )

    def _with_leader_shingles(self, df: DataFrame) -> DataFrame:
        leaders = self._ordered.select("node", "size", "shared").toDF(
            "leader", "leader_size", "leader_shingles"
        )
        # Force a sort-merge join: near-duplicates compress so well that their file size would trigger a broadcast.
        return skew_join(df, leaders.hint("merge"), "leader")

    def _families(self, part_size: int) -> DataFrame:
        """Delta-encode each set against its leader. Sets that match their leader get an odd ``family`` id."""
        overlap = (F.size("shared") - F.size("added")).cast("long")
        is_similar = 100 * overlap >= self._percent * (
            col("size") + col("leader_size") - overlap
        )
        members = self._with_leader_shingles(self._with_leaders())
        members = members.withColumn(
            "added", array_except("shared", "leader_shingles")
        ).select(
            (
                2 * col("leader")
                + (is_similar | (col("node") == col("leader"))).cast("int")
            ).alias("family"),
            "node",
            "size",
            "added",
            array_except("leader_shingles", "shared").alias("missing"),
            F.slice("shared", 1, self._prefix_length()).alias("prefix"),
            (col("size") - F.size("shared")).alias("prefix_start"),
        )
        members = stored(members, "set-families")
        load = greatest(
            count("*") / part_size,
            F.sum(F.size("added") + F.size("missing")) / _PART_DIFFERENCES,
        )
        family_stats = members.groupBy("family").agg(
            ceil(load).alias("parts"), (count("*") > 1).alias("several")
        )
        return stored(skew_join(members, family_stats, "family"), "set-families")

    def _candidate_families(self, within_families: bool) -> DataFrame:
        entries = self._members.select(
            "family", "parts", "size", "prefix_start", posexplode("prefix")
        )
        entries = entries.groupBy(
            col("col").alias("shingle"), "size", "family", "parts"
        ).agg(F.min(col("prefix_start") + col("pos")).alias("position"))
        n_segments = when(
            F.min("family") != F.max("family"),
            ceil(count("*") / self._segment_size).cast("int"),
        )
        counts = (
            entries.groupBy("shingle")
            .agg(n_segments.alias("segments"))
            .filter(col("segments").isNotNull())
        )
        # Split long inverted lists into segments, and process each pair of segments as a separate cell.
        entries = skew_join(entries, counts, "shingle").withColumn(
            "other", explode(index_array(col("segments")))
        )
        segment = pmod(xxhash64("family", "size"), "segments")
        cell = (
            least(segment, "other") * col("segments") + greatest(segment, "other")
        ).alias("cell")
        cells = entries.select(
            "shingle", cell, "size", "position", "family", "parts"
        ).repartition("shingle", "cell")
        cells = cells.sortWithinPartitions("shingle", "cell", "size", "position")
        pairs = map_to_longs(
            cells, partial(_probe_inverted_lists, percent=self._percent), _PAIR
        )
        self_join_members = self._members.filter(
            col("several") & ((col("family") % 2 == 0) | within_families)
        )
        return pairs.union(
            self_join_members.select("family", "parts", "family", "parts")
        ).distinct()

    def _candidates(self, within_families: bool) -> DataFrame:
        """Return the pairs of family chunks to compare, as ``left`` and ``right`` structs."""
        pairs = self._candidate_families(within_families).withColumn(
            "part", explode(index_array(col("parts")))
        )
        chunk_id = pmod(xxhash64("node"), "parts").alias("part")
        members = collect_list(struct("node", "size", "added", "missing")).alias(
            "members"
        )
        chunks = (
            self._members.groupBy("family", chunk_id)
            .agg(members)
            .withColumn("leader", shiftright("family", 1))
        )
        payload = struct("family", "leader_shingles", "members").alias("left")
        chunks = stored(
            self._with_leader_shingles(chunks).select("family", "part", payload),
            "family-parts",
        )
        chunks = chunks.hint("merge")

        pairs = pairs.repartition("family", "other_family", "part")
        pairs = pairs.withColumn("other_part", explode(index_array(col("other_parts"))))
        pairs = skew_join(
            pairs.filter("family != other_family OR part <= other_part"),
            chunks,
            ["family", "part"],
        )
        right_chunks = chunks.toDF("other_family", "other_part", "right")
        return skew_join(pairs, right_chunks, ["other_family", "other_part"]).select(
            "left", "right"
        )

    def _with_first_of_component(self, df: DataFrame) -> DataFrame:
        """Add ``first``, the representative document of each row's component, by joining on the set key."""
        candidates = self._candidates(within_families=False)
        edges = map_to_longs(
            candidates,
            partial(_spanning_edges, percent=self._percent),
            ["hub", "other"],
        )
        components = connected_components(stored(edges, "set-links")).withColumnRenamed(
            "node", "hub"
        )
        hub = when(col("family") % 2 == 1, shiftright("family", 1)).otherwise(
            col("node")
        )
        assigned = skew_join(
            self._members.select("node", hub.alias("hub")), components, "hub", "left"
        )
        assigned = assigned.select(
            "node", coalesce("component", "hub").alias("component")
        ).join(self._nodes, "node")
        assigned = stored(assigned, "set-components")
        representatives = assigned.groupBy("component").agg(
            F.min("first").alias("first")
        )
        linked = skew_join(assigned.drop("first"), representatives, "component").select(
            *SET_KEY, "first"
        )
        by_set = (
            self._sets.select(*SET_KEY, "first")
            .union(linked)
            .groupBy(*SET_KEY)
            .agg(F.min("first").alias("first"))
        )
        return skew_join(df, by_set, SET_KEY)


def _probe_inverted_lists(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[tuple[int, ...]]:
    """Yield pairs of families that share an inverted list and pass the size and position filters."""
    for _, rows in groupby(iter_batch_rows(batches), itemgetter(0, 1)):
        entries = [
            (size, position, (family, n_chunks))
            for _, _, size, position, family, n_chunks in rows
        ]
        blocks = [
            (size, list(block)) for size, block in groupby(entries, itemgetter(0))
        ]
        pairs = set()
        for size, position, family in entries:
            for other_size, block in blocks[
                bisect_left(blocks, -(-percent * size // 100), key=itemgetter(0)) :
            ]:
                min_overlap = -(-percent * (size + other_size) // (100 + percent))
                if other_size > size or size - position < min_overlap:
                    break
                for _, other_position, other_family in block:
                    if other_size - other_position < min_overlap:
                        break
                    if other_family != family:
                        pairs.add(min(family, other_family) + max(family, other_family))
        yield from pairs


class _FamilyChunk(NamedTuple):
    """A subset of a family's members, delta-encoded against the leader.

    ``signs[i]`` indicates whether member ``rows[i]`` adds (+1) or removes (-1) ``shingles[i]``.
    """

    family: int
    leader: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    shingles: np.ndarray
    signs: np.ndarray

    def hubs(self) -> np.ndarray:
        """Return each member's graph vertex: its leader if the two match, otherwise its own node."""
        return (
            np.full(len(self.nodes), self.family >> 1)
            if self.family % 2
            else self.nodes.copy()
        )

    def changes_within(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``shingles`` minus the leader's overlap with them."""
        return np.bincount(
            self.rows, self.signs * np.isin(self.shingles, shingles), len(self.nodes)
        ).astype(np.int64)

    def change_matrix(self, sorted_shingles: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.nodes), len(sorted_shingles)), np.float32)
        mask = np.isin(self.shingles, sorted_shingles)
        matrix[self.rows[mask], sorted_shingles.searchsorted(self.shingles[mask])] = (
            self.signs[mask]
        )
        return matrix


def _iter_chunk_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_FamilyChunk, _FamilyChunk]]:
    def unpack_chunk(chunk: pa.StructScalar) -> _FamilyChunk:
        nodes, sizes, *deltas = chunk["members"].values.flatten()
        shingles = [delta.flatten().to_numpy() for delta in deltas]
        rows = [
            np.repeat(np.arange(len(nodes)), delta.value_lengths().to_numpy())
            for delta in deltas
        ]
        sparse_deltas = (
            np.concatenate(rows),
            np.concatenate(shingles),
            np.repeat([1, -1], list(map(len, shingles))),
        )
        leader = chunk["leader_shingles"].values.to_numpy()
        return _FamilyChunk(
            chunk["family"].as_py(),
            leader,
            nodes.to_numpy(),
            sizes.to_numpy(),
            *sparse_deltas,
        )

    for batch in batches:
        yield from zip(
            map(unpack_chunk, batch["left"]), map(unpack_chunk, batch["right"])
        )


def _intersection_and_union_sizes(
    left: _FamilyChunk, right: _FamilyChunk
) -> tuple[np.ndarray, np.ndarray]:
    """Compute intersection and union sizes for all member pairs from the leaders' overlap and the members' deltas."""
    base_overlap = len(np.intersect1d(left.leader, right.leader, assume_unique=True))
    left_leader_overlaps = base_overlap + right.changes_within(left.leader)
    overlaps = left_leader_overlaps + left.changes_within(right.leader)[:, None]
    changed_in_both = np.intersect1d(left.shingles, right.shingles)
    for start in range(0, len(changed_in_both), _MATRIX_COLUMNS):
        columns = changed_in_both[start : start + _MATRIX_COLUMNS]
        overlaps += (
            left.change_matrix(columns) @ right.change_matrix(columns).T
        ).astype(np.int64)
    return overlaps, left.sizes[:, None] + right.sizes - overlaps


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[tuple[int, int]]:
    """For each pair of chunks, yield only the edges needed to preserve the connectivity of their matches."""
    for left, right in _iter_chunk_pairs(batches):
        overlaps, unions = _intersection_and_union_sizes(left, right)
        is_similar, hubs, components, edges = (
            100 * overlaps >= percent * unions,
            left.hubs(),
            right.hubs(),
            set(),
        )
        for row in np.flatnonzero(is_similar.any(axis=1)):
            adjacent = np.unique(components[is_similar[row]])
            edges.update(
                (hubs[row], component)
                for component in adjacent
                if component != hubs[row]
            )
            if len(adjacent) > 1:
                components[np.isin(components, adjacent)] = adjacent[0]
        yield from edges
