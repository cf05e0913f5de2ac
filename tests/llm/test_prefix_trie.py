"""All test chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit, size, split

from duebook.llm.digests import digest_ids
from duebook.llm.prefix_trie import build_trie, number_turns, prefix_trie
from duebook.llm.queries import build_trie_report
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, values

pytestmark = pytest.mark.usefixtures("spark")

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def group_conversations(rows):
    """Map each conversation ID to its (role, text) pairs in turn order."""
    normalized_rows = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    conversations = defaultdict(tuple)
    for conv_id, _, _, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        conversations[conv_id] += ((role, text),)
    return dict(conversations)


def reference_trie(conversations):
    rows = []

    def visit(conv_ids, depth, parent_conv_id, last_text):
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[conversations[conv_id][depth : depth + 1]].append(conv_id)
        terminal_ids = children.pop((), [])
        child_stats = [
            visit(child_ids, depth + 1, min(conv_ids), turn[0][1])
            for turn, child_ids in children.items()
        ]
        n_leaves = sum(n_leaves for n_leaves, _ in child_stats) or 1
        saved_tokens = sum(saved_tokens for _, saved_tokens in child_stats) + (
            len(conv_ids) - 1
        ) * len(last_text.encode())
        rows.append(
            (
                min(conv_ids),
                depth,
                parent_conv_id,
                len(conv_ids),
                len(children),
                n_leaves,
                saved_tokens,
                sha256(terminal_ids),
            )
        )
        return n_leaves, saved_tokens

    visit(list(conversations), 0, None, "")
    return sorted(rows)


def generate_branching_turns(seed):
    """Generate shuffled turn rows in which most conversations share a prefix with an earlier one."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(120):
        prefix = rng.choice(conversations)[: rng.randrange(30)]
        suffix = [
            (rng.choice(["user", "bot"]), rng.choice(["yes", "né", ""]))
            for _ in range(rng.randrange(8))
        ]
        conversations.append(prefix + suffix)
    conv_ids = rng.sample(range(-200, 2000), len(conversations))
    rows = [
        (conv_id, 3 * pos, *turn)
        for conv_id, turns in zip(conv_ids, conversations)
        for pos, turn in enumerate(turns)
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("band_height", [2, 5, 32])
def test_trie_matches_brute_force_across_band_heights(band_height):
    rows = generate_branching_turns(band_height)
    trie = prefix_trie(make_df(TURN_SCHEMA, rows), band_height=band_height)
    assert values(build_trie_report(trie)) == reference_trie(group_conversations(rows))


def test_report_with_custom_token_counts_and_empty_conversation():
    rows = [
        (1, 0, "user", "hi there"),
        (1, 1, "bot", "a"),
        (2, 0, "user", "hi there"),
        (3, 0, "bot", "hi there"),
    ]
    numbered_turns = number_turns(
        make_df(TURN_SCHEMA, rows), tokens=size(split("text", " "))
    )
    assert values(
        build_trie_report(
            build_trie(numbered_turns, make_df("conv_id long", [(9,), (1,), (None,)]))
        )
    ) == [
        (1, 0, None, 4, 2, 2, 2, sha256([9])),
        (1, 1, 1, 2, 1, 1, 2, sha256([2])),
        (1, 2, 1, 1, 0, 1, 0, sha256([1])),
        (3, 1, 1, 1, 0, 1, 0, sha256([3])),
    ]


def test_handles_nulls_ties_duplicates_edge_case_texts_and_conflicting_columns():
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "b", "x"),
            (1, 0, "a", "z"),
            (1, 0, "a", "y"),
            (1, 0, "a", "y"),
        ],
        *[
            (2, -7, "", ""),
            (2, 1, "a", "y"),
            (2, 2, "a", "y"),
            (2, 3, "a", "z"),
            (2, 4, "b", "x"),
        ],
        *[(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "a", "bc")],
        *[(5, 0, "a", "1"), (5, 1, "a", "2"), (6, 0, "a", "2"), (6, 1, "a", "1")],
        *[
            (conv_id, turn, "a", text)
            for conv_id in (7, 2**62)
            for turn, text in enumerate(EDGE_CASE_TEXTS)
        ],
        *[
            (conv_id, 0, "a", "é" * 10**6 + suffix)
            for conv_id, suffix in [(8, "1"), (9, "1"), (10, "2")]
        ],
    ]
    extra_columns = dict.fromkeys(["depth", "digest", "tokens", "parent"], lit("extra"))
    turns = with_conflicting_columns(make_df(TURN_SCHEMA, rows)).withColumns(
        extra_columns
    )
    assert values(build_trie_report(prefix_trie(turns))) == reference_trie(
        group_conversations(rows)
    )


def test_empty_input_produces_no_root_node():
    assert build_trie_report(prefix_trie(make_df(TURN_SCHEMA, []))).count() == 0


def test_handles_long_conversations_that_diverge_at_last_turn(spark):
    text_expr = "IF(id DIV 2 < 39999, 'same', string(id))"
    turns = spark.range(80_000).selectExpr(
        "id % 2 AS conv_id",
        "id DIV 2 AS turn",
        "'user' AS role",
        f"{text_expr} AS text",
    )
    nodes = prefix_trie(turns).nodes
    invariant = "n_leaves = IF(depth < 40000, 2, 1) AND saved_tokens = 4 * (40000 - greatest(depth, 1))"
    assert values(nodes.groupBy(expr(invariant)).count()) == [(True, 40_002)]


def test_digest_ids_hashes_long_lists_in_chunks(spark):
    df = spark.range(-5000, 5000).selectExpr("IF(id % 3 = 0, 0, id % 700) AS k", "id")
    ids_by_key = defaultdict(list)
    for key, row_id in df.collect():
        ids_by_key[key].append(row_id)
    digests = digest_ids(df, "k", "id", piece_bits=4)
    assert values(digests) == [
        (key, sha256(ids_by_key[key])) for key in sorted(ids_by_key)
    ]
