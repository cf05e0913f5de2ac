"""SpotSigs near-duplicate detection: document fingerprints that are robust to boilerplate such as menus and captions.

Stop words are frequent in prose and rare elsewhere. Each occurrence is an anchor that forms a signature with a short
chain of the following content words. A document's fingerprint is its set of signatures, and fingerprints are
compared by Jaccard similarity (Theobald, Siddharth and Paepcke, SIGIR 2008).

Sets are partitioned by length so that only those in the same or adjacent partitions can reach the threshold.
All other pairs are pruned without comparing signatures. Everything here runs inside the JVM.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    conv,
    count,
    crc32,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from duebook.llm.tasks import select_id_and_text
from duebook.operators.graph import connected_components
from duebook.operators.joins import lookup, salted_lookup, bloom_prefilter
from duebook.sources.scratch import materialize

# Stop words: articles, conjunctions, prepositions, pronouns and auxiliary verbs in English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an and are as at be been but by can for from had has have in is it not of on or that the this to was were
    which will with
    als am auch auf aus bei das dem den der des die ein eine einem einen einer es für hat im in ist mit nach nicht
    sich sie sind und von war wird zu
    au aux avec ce dans de des du en est et il la le les ne par pas pour que qui se sont sur un une
    al como con de del el en es la las lo los no para por que se su un una y
    """.split())

_WORD = r"[\p{L}\p{M}\p{N}]+"
_HEX_DIGITS = 16
_WORDS_PER_STAND_IN = 4
# Floating-point tolerance, so a ratio equal to the threshold is not rounded to just below it.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SpotRule:
    """Signature settings: take every ``distance``-th content word after each of ``anchors``, up to ``chain_length``.

    A run of more than ``max_gap`` content words is treated as a table or list rather than boilerplate, so a quarter
    of its words, sampled by checksum, become fallback anchors. Set ``max_gap`` to ``None`` to ignore such runs too.
    """

    anchors: frozenset[str] = COMMON_WORDS
    distance: int = 1
    chain_length: int = 2
    max_gap: int | None = 24

    def __post_init__(self) -> None:
        if not self.anchors or min(self.distance, self.chain_length) < 1:
            raise ValueError(
                "there must be anchors, and distance and chain_length must be positive"
            )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per element inside array functions."""
    return transform(array(value), lambda bound: func(bound))[0]


def _chain_signature(
    anchor: Column, content: Column, first: Column, rule: SpotRule
) -> Column:
    """Hash an anchor with its chain of content words from index ``first`` on, truncated at the end of the text."""
    steps = range(1, rule.chain_length + 1)
    return xxhash64(
        anchor, *(get(content, first + (step * rule.distance - 1)) for step in steps)
    )


def _fallback_signatures(
    content: Column, chain_starts: Column, rule: SpotRule
) -> Column:
    """Compute signatures in long gaps between anchors. ``chain_starts`` indexes the content word after each anchor."""

    def gap_positions(start: Column, end: Column) -> Column:
        return when(end - start > rule.max_gap, sequence(start, end - 1))

    gaps = zip_with(
        array_prepend(chain_starts, 0),
        array_append(chain_starts, size(content)),
        gap_positions,
    )
    positions = flatten(array_compact(gaps))
    sampled = F.filter(
        positions,
        lambda pos: crc32(get(content, pos).cast("binary")) % _WORDS_PER_STAND_IN == 0,
    )
    return transform(
        sampled, lambda pos: _chain_signature(get(content, pos), content, pos + 1, rule)
    )


def _anchor_signatures(words: Column, rule: SpotRule) -> Column:
    """Compute signatures for all anchors with a chain. The k-th anchor, at position i, follows i - k content words."""
    anchors = sorted(rule.anchors)
    anchor_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(anchors), pos))
    )
    content_words = F.filter(words, lambda word: ~word.isin(anchors))

    def hash_chains(positions: Column, content: Column) -> Column:
        def hash_chain(pos: Column, anchor_index: Column) -> Column:
            first = pos - anchor_index
            return when(
                first + rule.distance <= size(content),
                _chain_signature(get(words, pos), content, first, rule),
            )

        signatures = array_compact(transform(positions, hash_chain))
        if rule.max_gap is None:
            return signatures
        chain_starts = transform(
            positions, lambda pos, anchor_index: pos - anchor_index
        )
        return concat(signatures, _fallback_signatures(content, chain_starts, rule))

    return _evaluate_once(
        anchor_positions,
        lambda positions: _evaluate_once(
            content_words, partial(hash_chains, positions)
        ),
    )


def compute_signatures(text: Column, rule: SpotRule = SpotRule()) -> Column:
    """Fingerprint a full text of any length as a sorted, non-empty array of distinct 64-bit signatures.

    Words are lowercased runs of letters and digits. If a text yields no spot signatures (e.g. a short list), every
    word is used as an anchor. A text without words is hashed whole, and null is treated as an empty string.
    """
    text = coalesce(text.cast("string"), lit(""))

    def hash_words(words: Column) -> Column:
        per_word_signatures = transform(
            words, lambda word, pos: _chain_signature(word, words, pos + 1, rule)
        )
        fallback = when(size(words) > 0, per_word_signatures).otherwise(
            array(xxhash64(text))
        )
        return _evaluate_once(
            _anchor_signatures(words, rule),
            lambda sigs: when(size(sigs) > 0, sigs).otherwise(fallback),
        )

    return sort_array(
        array_distinct(
            _evaluate_once(regexp_extract_all(lower(text), lit(_WORD), 0), hash_words)
        )
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Serialise a fingerprint as 16 hex digits per signature, for systems without array types."""
    return array_join(
        transform(
            fingerprint, lambda signature: lpad(F.hex(signature), _HEX_DIGITS, "0")
        ),
        "",
    )


def fingerprint_from_hex(hex_string: Column) -> Column:
    """Parse a fingerprint serialised by ``fingerprint_to_hex``."""
    chunks = regexp_extract_all(hex_string, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(chunks, lambda chunk: conv(chunk, 16, -10).cast("long"))


def length_partition(fingerprint: Column, threshold: float) -> Column:
    """Return the length partition. Bounds grow by a factor of 1 / threshold, so sets two partitions apart cannot match."""
    if not 0 < threshold <= 1:
        raise ValueError("a threshold must be above 0 and at most 1")
    return floor(log(size(fingerprint)) / (_ROUNDING - math.log(threshold)))


def thresholded_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    The intersection is computed only if the length partitions differ by at most 1 and the size ratio allows a match.
    """
    sizes = size(left), size(right)
    is_adjacent = (
        F.abs(length_partition(left, threshold) - length_partition(right, threshold))
        <= 1
    )
    is_candidate = is_adjacent & (least(*sizes) / greatest(*sizes) >= threshold)

    def compute_similarity(overlap: Column) -> Column:
        jaccard = overlap / (sizes[0] + sizes[1] - overlap)
        return when(jaccard >= threshold, jaccard).otherwise(0.0)

    return when(
        is_candidate,
        _evaluate_once(size(array_intersect(left, right)), compute_similarity),
    ).otherwise(0.0)


def fingerprint_documents(docs: DataFrame, rule: SpotRule = SpotRule()) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint`` (see ``compute_signatures``) without a shuffle.

    Null ids and duplicate rows are preserved and other columns are ignored. Empty input returns no rows.
    """
    return select_id_and_text(docs).select(
        "doc_id", compute_signatures(col("text"), rule).alias("fingerprint")
    )


def compare_versions(
    docs: DataFrame, versions: list[str], threshold: float, rule: SpotRule = SpotRule()
) -> DataFrame:
    """Compare each row's ``text`` with the ``<version>_text`` columns of the same row.

    Adds ``fingerprint`` and, per version, ``<version>_fingerprint`` and ``near_<version>`` (``thresholded_jaccard``).
    Existing columns with these names are overwritten. All rows and all other columns are preserved.
    """
    prefixes = ["", *(f"{version}_" for version in versions)]
    fingerprinted = docs.withColumns(
        {
            f"{prefix}fingerprint": compute_signatures(col(f"{prefix}text"), rule)
            for prefix in prefixes
        }
    )
    base_fingerprint = col("fingerprint")
    return fingerprinted.withColumns(
        {
            f"near_{version}": thresholded_jaccard(
                base_fingerprint, col(f"{version}_fingerprint"), threshold
            )
            for version in versions
        }
    )


def _can_reach_threshold(
    overlap: Column, total_size: Column, threshold: float
) -> Column:
    """Check whether two sets with sizes summing to ``total_size`` meet the threshold given ``overlap`` shared elements."""
    return overlap * (1 + threshold) >= total_size * threshold * (1 - _ROUNDING)


def _postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index per length partition, prefix-filtered to signatures that can be a match's rarest shared one.

    ``rest`` counts a set's signatures from that one on and bounds the overlap, so a frequent passage only pairs up
    documents with little other content. Each set is indexed in its own partition and, flagged ``guest``, in the next.
    """
    partition = length_partition(col("fingerprint"), threshold).alias("partition")
    exploded = sets.select(
        "node",
        size("fingerprint").alias("size"),
        partition,
        explode("fingerprint").alias("key"),
    )
    shared_keys = materialize(exploded.groupBy("key").count().filter("count > 1"))
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "key")
    )
    ranked = salted_lookup(
        bloom_prefilter(exploded, shared_keys, ["key"]), shared_keys, ["key"], by="node"
    ).withColumn("rest", max_overlap)
    prefix_entries = ranked.filter(
        _can_reach_threshold(col("rest"), col("size") + col("rest"), threshold)
    )
    postings = materialize(
        prefix_entries.selectExpr("*", "explode(array(0, 1)) AS guest").selectExpr(
            "node",
            "size",
            "rest",
            "xxhash64(key, partition + guest) AS list",
            "guest = 1 AS guest",
        )
    )
    min_sizes = postings.groupBy("list").agg(F.min("size").alias("smallest"))
    is_candidate = _can_reach_threshold(
        col("rest"), col("size") + col("smallest"), threshold
    )
    return (
        salted_lookup(postings, min_sizes, ["list"], by="node")
        .filter(is_candidate)
        .drop("smallest")
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate node pairs (``a``, ``b``) whose Jaccard similarity meets the threshold."""
    pairs = materialize(pairs.filter("a != b").distinct())
    with_first = salted_lookup(pairs, sets.toDF("a", "first"), ["a"], by="b")
    with_both = lookup(with_first, sets.toDF("b", "second"), ["b"], "inner")
    return with_both.filter(
        thresholded_jaccard(col("first"), col("second"), threshold) > 0
    ).select("a", "b")


def _cluster_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Assign each ``node`` a ``component``. Large near-duplicate groups use star edges to avoid all-pairs comparison."""
    postings = materialize(_postings(sets, threshold))
    leaders = postings.groupBy("list").agg(
        expr("min_by(node, (size, node)) AS leader"), count("*").alias("length")
    )
    shared_postings = materialize(
        salted_lookup(
            postings, leaders.filter("length > 1").drop("length"), ["list"], by="node"
        )
    )
    star_edges = materialize(
        _verified(
            shared_postings.selectExpr("leader AS a", "node AS b"), sets, threshold
        )
    )
    components = materialize(connected_components(sets.select("node"), star_edges))

    # Nodes outside the component of their posting list's leader must still be compared with the rest of that list.
    members = materialize(lookup(shared_postings, components, ["node"], "inner"))
    leader_components = members.filter("node = leader").selectExpr(
        "list", "component AS led"
    )
    unmatched = salted_lookup(members, leader_components, ["list"], by="node").filter(
        "component != led"
    )
    pairs = salted_lookup(
        members,
        unmatched.select("list", struct("*").alias("stray")),
        ["list"],
        by="node",
    )
    unresolved = pairs.filter(
        "component != stray.component AND node != leader AND NOT (guest AND stray.guest)"
    )
    candidates = unresolved.filter(
        _can_reach_threshold(
            least("rest", "stray.rest"), expr("size + stray.size"), threshold
        )
    )
    extra_edges = _verified(
        candidates.selectExpr("stray.node AS a", "node AS b"), sets, threshold
    )
    return connected_components(sets.select("node"), star_edges.union(extra_edges))


def match_documents(
    docs: DataFrame, threshold: float = 0.75, rule: SpotRule = SpotRule()
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``doc_id`` and ``class_id`` (the smallest id in its cluster).

    No match at or above ``threshold`` is missed, and identical fingerprints are deduplicated before comparison. Null
    and empty texts match each other. Rows with a null id are dropped, duplicate rows are preserved and other columns
    are ignored. Empty input returns no rows.
    """
    fingerprinted = materialize(
        fingerprint_documents(docs, rule)
        .dropna()
        .withColumn("node", xxhash64("fingerprint"))
    )
    sets = materialize(
        fingerprinted.select("node", "fingerprint").dropDuplicates(["node"])
    )
    members = salted_lookup(
        fingerprinted.drop("fingerprint"),
        _cluster_similar_sets(sets, threshold),
        ["node"],
        by="doc_id",
    )
    members = materialize(members)
    class_ids = members.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return salted_lookup(members, class_ids, ["component"], by="doc_id").select(
        "doc_id", "class_id"
    )
