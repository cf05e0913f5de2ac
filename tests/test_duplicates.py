"""Tests for duplicate client detection. All names and addresses are synthetic."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from duebook.customers.duplicates import find_duplicate_clients
from tests.support import customers, values

pytestmark = pytest.mark.usefixtures("spark")


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


def are_linked(left, right):
    left, right = (
        {column: re.sub("[ .]", "", text or "").lower() for column, text in row.items()}
        for row in (left, right)
    )

    def matches_on(column):
        return left[column] == right[column] != ""

    name_match = (
        matches_on("city")
        and left["name"]
        and right["name"]
        and edit_distance(left["name"], right["name"]) <= 2
    )
    return name_match or (matches_on("add1") and matches_on("postcode"))


def test_groups_and_link_counts_match_brute_force_comparison():
    rng, rows = random.Random(0), []
    base_names = [
        "".join(rng.choices("abcdé𝔞", k=length))
        for length in (1, 2, 4, 9, 39, 40, 41, 42, 70)
        for _ in range(2)
    ]
    for i in range(240):
        name = list(rng.choice(base_names))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(name) + 1)
            name[pos : pos + rng.randint(0, 1)] = rng.choices(
                "Xé .", k=rng.randint(0, 1)
            )
        address = {
            "add1": f"{rng.randrange(30)} Mill St.",
            "postcode": rng.choice(["A1", "a 1", ".", None, None]),
        }
        rows.append(
            {
                "custid": f"{i:06d}",
                "name": "".join(name),
                "city": rng.choice("AaB "),
                **address,
            }
        )

    groups, link_counts = {row["custid"]: {row["custid"]} for row in rows}, {
        row["custid"]: 0 for row in rows
    }
    for left, right in (pair for pair in combinations(rows, 2) if are_linked(*pair)):
        merged = groups[left["custid"]] | groups[right["custid"]]
        groups |= dict.fromkeys(merged, merged)
        link_counts[left["custid"]] += 1
        link_counts[right["custid"]] += 1
    expected = [
        (custid, min(groups[custid]), len(groups[custid]), count)
        for custid, count in link_counts.items()
        if count
    ]
    assert values(find_duplicate_clients(customers(*rows))) == expected


def test_survivor_is_most_recently_active_client_and_accounts_are_excluded():
    duplicates_df = find_duplicate_clients(
        customers(
            {"custid": "000001", "name": "Acme, Ltd.", "city": "Ur"},
            {
                "custid": "000002",
                "name": "ACME LTD",
                "city": "ur",
                "lastaract": "2015-01-01",
            },
            {
                "custid": "CJN7",
                "name": "Akme Lt",
                "city": "UR",
                "lastaract": "2015-01-01",
            },
            {
                "custid": "000002001",
                "name": "Acme Ltd",
                "city": "Ur",
                "lastaract": "2016-01-01",
            },
            {"custid": "000003", "name": "ÉÉÉ", "city": "Ur"},
            {"custid": "000004", "name": "ééé", "city": "Ur"},
        )
    )
    assert values(duplicates_df) == [
        (custid, "000002", 3, 2) for custid in ("000001", "000002", "CJN7")
    ]


def test_groups_50k_clients_at_one_address_without_pairwise_comparison(spark):
    shared_columns = (
        "'1 Tower' AS add1",
        "'T1' AS postcode",
        "'Ur' AS city",
        "timestamp_ntz '2016-01-01' AS lastaract",
    )
    clients_df = spark.range(50_000).selectExpr(
        "lpad(id, 6, '0') AS custid", "concat('n', id % 2) AS name", *shared_columns
    )
    summary_df = (
        find_duplicate_clients(clients_df)
        .groupBy("survivor_id", "group_size", "link_count")
        .agg(F.count("*"))
    )
    assert values(summary_df) == [("000000", 50_000, 49_999, 50_000)]
