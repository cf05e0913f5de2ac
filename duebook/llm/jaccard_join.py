"""Exact Jaccard similarity join on word shingles, using size-banded tiles and bitmap signatures.

Shingle sets are compared within tiles (blocking groups). Each tile is partitioned into size bands, and each band into
cells of bounded size. Within a cell, every set gets a bitmap signature. The Hamming distance between two signatures
gives an upper bound on the overlap, so the exact intersection is only computed for pairs that can still reach the
threshold. Pairs that are already connected are skipped.

1. Use the fingerprint index to find documents that share shingles, and prune those with too many unique shingles to
   match anything. Deduplicate the rest, so that one *node* represents all documents with an identical set.
2. Assign each node to the tile of the earlier document it has the most index matches with. This pass is linear in the
   input and finds nearly all connections, so the cost per member does not grow with a near-duplicate cluster's size.
3. Treat components that share too few shingles with other components as resolved. For the rest, apply prefix
   filtering: order shingles by ascending frequency and map each to a tile, identified by the first set containing it.
   Two matching sets must share a shingle in their prefixes, so each set is assigned to the tiles of its prefix
   shingles and compared with every set from another component there. This produces no false negatives.

``jaccard_join`` only needs enough links to connect each cluster. ``build_link_graph`` finds all links by skipping
step 2 and treating each node as its own component.

Shingles are compared by their 64-bit fingerprints. The number of cells (but not their size) grows quadratically only
when very many sets fall just below the threshold.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from duebook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_sorted_indices,
    run_start_mask,
)
from duebook.llm.components import components
from duebook.llm.fingerprints import Entries, find_duplicate_blocks
from duebook.llm.tasks import Columns, select_id_and_text, map_groups, map_slices
from duebook.llm.words import Words, rolling_hashes
from duebook.operators.joins import lookup, bloom_prefilter
from duebook.sources.scratch import materialize, materialized

# Fixed weight added to each set's shingle count, which bounds the number of sets per cell.
_SET_WEIGHT = 256
# In the first pass, one in this many sets is replicated to the next cell of its band to connect the cells.
_VISITOR_INTERVAL = 16
# First-pass cells should hold enough sets for some of them to be replicated.
_MIN_CHUNK_WEIGHT = 2**15
_BITS_PER_SHINGLE = 4
_CELL_KEY = ["tile", "band", "cell"]


class SimilarityResult(NamedTuple):
    """``classes`` maps each ``doc_id`` to its ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    ``links`` contains a ``doc_id``, a smaller ``other_id`` and their ``jaccard`` similarity. It does not list every
    matching pair, only enough to connect each cluster so that every membership is traceable.
    """

    classes: DataFrame
    links: DataFrame


class LinkGraph(NamedTuple):
    """``members`` maps each ``doc_id`` to its ``representative_id`` and ``n_links``, its number of linked documents.

    A representative is the first document with an identical set. ``links`` contains a ``doc_id``, a smaller
    ``other_id`` and their ``jaccard`` for each linked pair of representatives, and applies to all their member pairs.
    """

    members: DataFrame
    links: DataFrame


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle fingerprints as a flat array with offsets."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    shingles, counts = words.windows(shingle_words)
    short_rows = np.flatnonzero((words.counts > 0) & (counts == 0))
    short_hashes = [
        rolling_hashes(
            words.hashes[slice(*words.offsets[row : row + 2])], words.counts[row]
        )[0]
        for row in short_rows
    ]
    shingles = np.insert(
        shingles,
        lengths_to_offsets(counts)[short_rows],
        np.array(short_hashes, np.uint64),
    ).view(np.int64)
    counts[short_rows] = 1
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    distinct_indices = np.flatnonzero(
        run_start_mask(shingles, lengths_to_parent_indices(counts))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.array(digests, pa.binary())


def _find_shared_shingle_links(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return index links and their ``matches``. Only shingles with a negative fingerprint (half) are indexed."""

    def build_entries(batch: pa.RecordBatch) -> Entries:
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        return Entries(shingles.view(np.uint64), doc_ids, np.zeros_like(doc_ids)).take(
            shingles < 0
        )

    return (
        find_duplicate_blocks(texts, build_entries)
        .groupBy("doc_id", "earlier_id")
        .agg(F.sum("matches").alias("matches"))
    )


def _is_link_candidate(threshold: Fraction) -> Column:
    """Check whether a set has enough ``matches`` to link, assuming all its ``unindexed`` shingles also match."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(
        f"size > 0 AND (coalesce(matches, 0) + unindexed) * {denominator} >= size * {numerator}"
    )


def _build_document_profiles(
    texts: DataFrame, index_links: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each document's set ``size``, ``digest``, ``matches`` and ``home`` (best-matching earlier document)."""

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        unindexed_counts = np.diff(lengths_to_offsets(shingles >= 0)[offsets])
        return (
            batch["doc_id"],
            np.diff(offsets),
            _hash_shingle_sets(shingles, offsets),
            unindexed_counts,
        )

    endpoints = index_links.selectExpr(
        "stack(2, doc_id, earlier_id, earlier_id, NULL) AS (doc_id, home)", "matches"
    )
    return (
        map_slices(
            texts,
            profile_batch,
            "doc_id long, size long, digest binary, unindexed long",
        )
        .unionByName(endpoints, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max(struct("size", "digest", "unindexed")).alias("largest"),
            F.sum("matches").alias("matches"),
            expr(
                "max_by(home, struct(matches, home)) FILTER (WHERE home IS NOT NULL) AS home"
            ),
        )
        .select("doc_id", "largest.*", "matches", "home")
    )


def _build_node_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``shingles`` of each ``node``, the first document with a given ``digest``."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        matches_digest = pc.equal(
            _hash_shingle_sets(shingles, offsets), batch["digest"]
        )
        return batch["node"].filter(matches_digest), to_list_array(
            shingles, offsets
        ).filter(matches_digest)

    prefiltered = bloom_prefilter(
        texts.withColumnRenamed("doc_id", "node"), nodes, ["node"]
    )
    return map_slices(
        prefiltered.join(nodes, "node").distinct(),
        shingle_batch,
        "node long, shingles array<long>",
    )


def _find_unresolved_nodes(
    labelled: DataFrame, index_links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each ``node`` that may still link to a set outside its ``component``.

    The index connects all documents containing a shingle, so a cross-component link counts any shared externally.
    """
    for id_col in ("doc_id", "earlier_id"):
        index_links = lookup(
            index_links,
            labelled.selectExpr(f"doc_id AS {id_col}", "component"),
            [id_col],
        )
        index_links = index_links.withColumn(
            id_col, coalesce("component", id_col)
        ).drop("component")
    cross_links = index_links.filter("doc_id != earlier_id").withColumn(
        "component", explode(array("doc_id", "earlier_id"))
    )
    external_matches = cross_links.groupBy("component").agg(
        F.sum("matches").alias("matches")
    )
    nodes = lookup(labelled.filter("doc_id = node"), external_matches, ["component"])
    return nodes.filter(_is_link_candidate(threshold)).select("node", "component")


def _assign_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``node`` to every ``tile`` where it may match a set from another ``component``."""
    numerator, denominator = threshold.as_integer_ratio()
    member_cols = ["node", "component", "size"]
    occurrences = sets.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS key",
    )
    shared_shingles = (
        occurrences.groupBy("key")
        .agg(
            expr("count(*) holders"),
            expr("min(node) tile"),
            expr("min(component) < max(component) crosses"),
        )
        .filter("crosses")
    )
    runs = (
        lookup(occurrences, shared_shingles, ["key"], "inner")
        .groupBy(*member_cols, "holders", "tile")
        .count()
    )
    # The overlap of two sets is at most the size of either suffix starting at their first common run of shingles.
    suffix_size = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("holders"), desc("tile"))
    )
    prefix_runs = runs.withColumn("rest", suffix_size).filter(
        col("rest") * denominator >= col("size") * numerator
    )
    members = materialize(
        prefix_runs.groupBy(*member_cols, "tile").agg(F.max("rest").alias("rest"))
    )
    tiles = members.groupBy("tile").agg(F.min("size").alias("smallest"))
    may_link = (
        col("rest") * (numerator + denominator)
        >= (col("size") + col("smallest")) * numerator
    )
    return (
        lookup(members, tiles, ["tile"], "inner")
        .filter(may_link)
        .select(*member_cols, "tile")
    )


def _assign_size_bands(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign size bands. Band b holds sets whose size has bit length b, plus smaller sets that could match them."""
    numerator, denominator = threshold.as_integer_ratio()
    bands = expr(
        f"explode(sequence(length(bin(size)), length(bin(size * {denominator} DIV {numerator}))))"
    )
    return members.withColumn("band", bands).withColumn(
        "weight", col("size") + _SET_WEIGHT
    )


def _node_hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_buckets_col))


def _build_intra_chunk_cells(members: DataFrame, chunk_weight: int) -> DataFrame:
    """Hash-partition each band into chunks, with one cell per chunk."""
    num_chunks = ceil(F.sum("weight") / chunk_weight).alias("chunks")
    bands = (
        members.groupBy("tile", "band")
        .agg(num_chunks, count("*").alias("sets"))
        .filter("sets > 1")
    )
    chunk = _node_hash_bucket("chunks")
    replica_offset = (F.hash("node") % _VISITOR_INTERVAL == 0).cast("int")
    cells = array_distinct(array(chunk, (chunk + replica_offset) % col("chunks")))
    return lookup(members, bands, ["tile", "band"], "inner").withColumn(
        "cell", explode(cells)
    )


def _build_cross_chunk_cells(
    members: DataFrame, chunk_weight: int, partition_weight: int
) -> DataFrame:
    """Build two-chunk cells covering all pairs of sets in a band, except pairs within its largest component.

    The other sets are replicated to each chunk of that component, so its chunks shrink only when those sets are few.
    """
    remaining_weight = F.sum("weight") - F.max("weight")
    component_chunk_weight = least(
        greatest(remaining_weight, lit(partition_weight)), lit(chunk_weight)
    )
    bands = (
        members.groupBy("tile", "band", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("tile", "band")
        .agg(
            max_by("component", struct("weight", "component")).alias("largest"),
            ceil(F.max("weight") / component_chunk_weight).alias("settled"),
            ceil(remaining_weight / chunk_weight).alias("loose"),
        )
        .filter("loose > 0")
    )
    chunk = when(
        expr("component = largest"), col("loose") + _node_hash_bucket("settled")
    ).otherwise(_node_hash_bucket("loose"))
    return (
        lookup(members, bands, ["tile", "band"], "inner")
        .withColumn("chunk", chunk)
        .withColumn(
            "partner",
            expr(
                "explode(sequence(0L, IF(chunk < loose, loose + settled, loose) - 1))"
            ),
        )
        .filter("partner != chunk")
        .withColumn(
            "cell", expr("greatest(chunk, partner) * loose + least(chunk, partner)")
        )
    )


def build_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap per set. The Hamming distance of two bitmaps is at most the sets' symmetric difference."""
    width = -(-int(sizes.max()) * _BITS_PER_SHINGLE // 64)
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    keys = shingles.view(np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        lengths_to_parent_indices(sizes) * width + ((keys >> 6) % width).view(np.int64),
        1 << (keys & 63),
    )
    return bitmaps.reshape(len(sizes), width)


def _find_cell_links(cell: pa.Table, threshold: Fraction, merging: bool) -> Columns:
    """Return a cell's cross-component links and similarities. With ``merging``, each link merges its components."""
    numerator, denominator = threshold.as_integer_ratio()
    cell = cell.sort_by([("size", "ascending"), ("node", "ascending")])
    sizes = cell["size"].to_numpy()
    labels = cell["component"].to_numpy().copy()
    shingles = pc.list_flatten(cell["shingles"]).to_numpy()
    sets = np.split(shingles, np.cumsum(sizes[:-1]))
    signatures = build_bitmaps(shingles, sizes)
    links = []
    for row, start in enumerate(
        np.searchsorted(sizes * denominator, sizes * numerator)
    ):
        other_rows = start + np.flatnonzero(labels[start:row] != labels[row])
        hamming_distances = np.bitwise_count(
            signatures[other_rows] ^ signatures[row]
        ).sum(axis=1, dtype=np.int64)
        size_sums = sizes[other_rows] + sizes[row]
        is_candidate = (size_sums - hamming_distances) // 2 * (
            numerator + denominator
        ) >= size_sums * numerator
        other_rows = other_rows[is_candidate][
            np.argsort(hamming_distances[is_candidate], kind="stable")
        ]
        while len(other_rows):
            other_row = other_rows[0]
            other_rows = other_rows[1:]
            overlap = np.count_nonzero(
                find_sorted_indices(sets[row], sets[other_row]) >= 0
            )
            if (
                overlap * (numerator + denominator)
                >= (sizes[other_row] + sizes[row]) * numerator
            ):
                links.append((row, other_row, overlap))
                if merging:
                    min_label, max_label = sorted((labels[row], labels[other_row]))
                    labels[labels == max_label] = min_label
                    other_rows = other_rows[labels[other_rows] != min_label]
    rows, other_rows, overlaps = np.array(links, np.int64).reshape(-1, 3).T
    return (
        cell["node"].take(rows),
        cell["node"].take(other_rows),
        overlaps / (sizes[rows] + sizes[other_rows] - overlaps),
    )


def _compute_links(
    cells: DataFrame, sets: DataFrame, threshold: Fraction, merging: bool = True
) -> DataFrame:
    cell_sets = lookup(
        cells.select(*_CELL_KEY, "node", "size", "component"),
        sets.drop("component"),
        ["node"],
        "inner",
    )
    find_links = partial(_find_cell_links, threshold=threshold, merging=merging)
    return materialize(
        map_groups(cell_sets, _CELL_KEY, find_links, "a long, b long, jaccard double")
    )


def _deduplicate_links(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "greatest(a, b) AS doc_id", "least(a, b) AS other_id", "jaccard"
    ).distinct()


def _compute_partition_weight(candidates: DataFrame) -> int:
    """Return the weight per shuffle partition, used to split a duplicate cluster even if it fits in one task."""
    total_weight = (
        candidates.filter("doc_id = node")
        .agg(F.sum(col("size") + _SET_WEIGHT))
        .first()[0]
        or 0
    )
    return max(
        total_weight
        // int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MIN_CHUNK_WEIGHT,
    )


def _find_spanning_links(
    candidates: DataFrame,
    sets: DataFrame,
    index_links: DataFrame,
    threshold: Fraction,
    chunk_weight: int,
) -> DataFrame:
    """Find enough node links to span every connected component. ``candidates`` holds profiles with their nodes."""
    initial_tiles = candidates.selectExpr(
        "node", "node AS component", "size", "explode(array(doc_id, home)) AS tile"
    )
    partition_weight = _compute_partition_weight(candidates)
    cells = _build_intra_chunk_cells(
        _assign_size_bands(initial_tiles.dropna().distinct(), threshold),
        min(chunk_weight, partition_weight),
    )
    initial_links = _compute_links(cells, sets, threshold)

    labelled = lookup(
        candidates.select("doc_id", "node", "size", "unindexed"),
        components(initial_links),
        ["node"],
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    with materialized(
        sets.join(_find_unresolved_nodes(labelled, index_links, threshold), "node")
    ) as unresolved:
        members = materialize(
            _assign_size_bands(_assign_tiles(unresolved, threshold), threshold)
        )
        return initial_links.union(
            _compute_links(
                _build_cross_chunk_cells(members, chunk_weight, partition_weight),
                unresolved,
                threshold,
            )
        )


class _ProfiledCorpus:
    """Result of step 1: ``candidates`` holds the profiles that may link, with their nodes, and ``loners`` the rest."""

    def __init__(self, docs: DataFrame, threshold: float, shingle_words: int) -> None:
        self.threshold = Fraction(round(threshold * 10_000), 10_000)
        if not 0 < self.threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle must have a word"
            )
        texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
        self.sharing = materialize(_find_shared_shingle_links(texts, shingle_words))
        profiles = materialize(
            _build_document_profiles(texts, self.sharing, shingle_words)
        )
        candidate_profiles = profiles.filter(_is_link_candidate(self.threshold))
        self.loners = profiles.filter(~_is_link_candidate(self.threshold))
        nodes = candidate_profiles.groupBy("digest").agg(F.min("doc_id").alias("node"))
        self.candidates = materialize(
            lookup(candidate_profiles, nodes, ["digest"], "inner")
        )
        self.sets = _build_node_shingle_sets(
            texts,
            self.candidates.filter("doc_id = node").select("node", "digest"),
            shingle_words,
        )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    chunk_weight: int = 2**20,
) -> SimilarityResult:
    """Cluster documents into the connected components of their similarity graph.

    Text is tokenized on U+0020 and U+0009 to U+000D, with A to Z lowercased. Documents are linked when their shingle
    sets have a Jaccard similarity of at least ``threshold``, which is rounded to four decimals. A task holds about
    twice ``chunk_weight`` shingles, or two sets if those are larger.

    A text shorter than ``shingle_words`` has one shingle. A null or blank text has none and matches nothing, not even
    another blank text. Rows with a null id are dropped. Rows sharing an id are treated as one document, using their
    largest set. Other columns are ignored, and empty input returns no rows.
    """
    corpus = _ProfiledCorpus(docs, threshold, shingle_words)
    with materialized(corpus.sets) as sets:
        links = _find_spanning_links(
            corpus.candidates, sets, corpus.sharing, corpus.threshold, chunk_weight
        )
    clusters = (
        lookup(corpus.candidates, components(links), ["node"])
        .unionByName(corpus.loners, allowMissingColumns=True)
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, node, doc_id) AS component_id",
        )
    )
    duplicate_links = corpus.candidates.filter("doc_id != node").select(
        "doc_id", "node", lit(1.0)
    )
    return SimilarityResult(clusters, _deduplicate_links(links).union(duplicate_links))


def build_link_graph(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    chunk_weight: int = 2**17,
) -> LinkGraph:
    """Return all links between distinct sets and each document's degree. Edge cases follow ``jaccard_join``.

    Documents with identical sets are counted rather than paired. All near-duplicate links are retained, so runtime
    and output size grow with their number, while ``chunk_weight`` bounds how many a task finds at a time. A null or
    blank text is its own representative and has no links.
    """
    corpus = _ProfiledCorpus(docs, threshold, shingle_words)
    with materialized(corpus.sets.withColumn("component", col("node"))) as sets:
        tile_members = materialize(
            _assign_size_bands(_assign_tiles(sets, corpus.threshold), corpus.threshold)
        )
        cells = _build_cross_chunk_cells(
            tile_members, chunk_weight, _compute_partition_weight(corpus.candidates)
        )
        raw_links = _compute_links(cells, sets, corpus.threshold, merging=False)
    links = materialize(_deduplicate_links(raw_links))
    member_counts = corpus.candidates.groupBy(col("node").alias("partner")).count()
    symmetric_links = links.selectExpr(
        "stack(2, doc_id, other_id, other_id, doc_id) AS (node, partner)"
    )
    degrees = (
        lookup(symmetric_links, member_counts, ["partner"], "inner")
        .select("node", "count")
        .union(member_counts.select("partner", col("count") - 1))
        .groupBy("node")
        .agg(F.sum("count").alias("n_links"))
    )
    members = (
        lookup(corpus.candidates, degrees, ["node"])
        .unionByName(corpus.loners, allowMissingColumns=True)
        .selectExpr(
            "doc_id",
            "coalesce(node, doc_id) AS representative_id",
            "coalesce(n_links, 0) AS n_links",
        )
    )
    return LinkGraph(members, links)


def remove_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep all rows and columns of the document with the smallest id in each cluster, plus rows with a null id."""
    duplicate_ids = (
        jaccard_join(docs, threshold, shingle_words)
        .classes.filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(materialize(duplicate_ids), "doc_id", "left_anti").to(docs.schema)
