"""Test near-duplicate detection, connected components and PageRank against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from loadwright.operators import graphs
from loadwright.plans.profiling import accounts
from loadwright.plans.reports.traders import trader_rank
from loadwright.tickets import SALES, USERS
from tests.support import assert_rows_equal, group_by


def address(user):
    return (user.email or "").strip(" ").lower()


def one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    diff_index = next(
        (i for i, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter)
    )
    return (
        shorter[diff_index + (len(shorter) == len(longer)) :]
        == longer[diff_index + 1 :]
    )


def compute_expected_clusters(nodes, edges):
    cluster_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if cluster_by_node[a] is not cluster_by_node[b]:
            merged = cluster_by_node[a] | cluster_by_node[b]
            cluster_by_node |= dict.fromkeys(merged, merged)
    return [
        (node, min(cluster), len(cluster)) for node, cluster in cluster_by_node.items()
    ]


def compute_expected_ranks(edges, iterations):
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    nodes = set(out_degree | in_degree)
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass, contribs = (
            sum(ranks[node] for node in nodes if not out_degree[node]),
            Counter(),
        )
        for a, b in edges:
            contribs[b] += ranks[a] / out_degree[a]
        ranks = {
            n: 0.15 / len(nodes) + 0.85 * (contribs[n] + dangling_mass / len(nodes))
            for n in nodes
        }
    return [(node, in_degree[node], out_degree[node], ranks[node]) for node in nodes]


def test_near_duplicate_emails(spark, data):
    users_by_email = group_by(filter(address, data.rows(USERS)), address)
    min_user_ids = {
        email: min(user.userid for user in users)
        for email, users in users_by_email.items()
    }
    pairs = [
        pair for pair in combinations(sorted(min_user_ids), 2) if one_edit_apart(*pair)
    ]
    expected = [(a, b, min_user_ids[a], min_user_ids[b]) for a, b in pairs]
    assert_rows_equal(accounts.near_duplicate_emails(spark, data.dir), expected)


def test_duplicate_user_clusters(spark, data):
    def normalize_phone(user):
        return "".join(
            character for character in user.phone or "" if character in "0123456789"
        )

    edges = [
        (users[0].userid, user.userid)
        for key_fn in (address, normalize_phone)
        for users in group_by(filter(key_fn, data.rows(USERS)), key_fn).values()
        for user in users
    ]
    expected = compute_expected_clusters(data.greatest(USERS), edges)
    assert_rows_equal(accounts.duplicate_user_clusters(spark, data.dir), expected)


def test_trader_rank(spark, data):
    edges = {
        (s.buyerid, s.sellerid) for s in data.rows(SALES) if s.buyerid != s.sellerid
    }
    assert_rows_equal(trader_rank(spark, data.dir), compute_expected_ranks(edges, 20))


def test_connected_components_converges_quickly_on_long_chains(spark, monkeypatch):
    shuffled_nodes = random.Random(1).sample(range(1000, 1300), 300)
    edges = [*zip(range(300), range(1, 301)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(5000, leaf) for leaf in range(4000, 4300)]
    calls = []
    original_materialize = graphs.materialize_counted
    monkeypatch.setattr(
        graphs,
        "materialize_counted",
        lambda df: calls.append(1) or original_materialize(df),
    )
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "source LONG, target LONG")
    )
    assert_rows_equal(
        components_df,
        compute_expected_clusters({node for edge in edges for node in edge}, edges),
    )
    assert len(calls) < 20


@pytest.mark.parametrize(
    "edges", [[], [(0, n) for n in range(1, 30)] + [(1, 0), (2, 1)]]
)
def test_sharding_a_hot_key_leaves_ranks_unchanged(spark, monkeypatch, edges):
    monkeypatch.setattr(graphs, "HOT_KEY_ROWS", 4)
    ranks_df = graphs.page_rank(
        spark.createDataFrame(edges * 2, "source LONG, target LONG"), 3
    )
    assert_rows_equal(ranks_df, compute_expected_ranks(edges, 3))
