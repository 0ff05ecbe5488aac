"""Test graph queries against pure Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from countinghouse.operators.graphs import connected_components, find_nearest_origins
from countinghouse.queries.accounts import account_flow_rank
from countinghouse.queries.loans import bad_loan_exposure_hops
from countinghouse.schemas import INTEGER, columns
from tests.builders import make_df
from tests.comparison import assert_same_rows, fetch_sql_rows, collect_rows

PAYMENTS_SQL = """
SELECT account_id, account, sum(amount) FROM bank_txn
WHERE type = 'Withdrawal' AND amount > 0 AND account_id <> account
GROUP BY ALL
"""


def create_edges_df(spark, edges):
    rows = ({"source": source, "target": target} for source, target in edges)
    return make_df(spark, columns(source=INTEGER, target=INTEGER), *rows)


def test_flow_rank_matches_twenty_pagerank_iterations(spark, data_dir, monkeypatch):
    monkeypatch.setattr("countinghouse.operators.graphs.EDGES_PER_SLICE", 5)
    payments = fetch_sql_rows(data_dir, PAYMENTS_SQL)
    nodes = {node for payer, payee, _ in payments for node in (payer, payee)}
    outflows = Counter()
    for payer, _, amount in payments:
        outflows[payer] += amount
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if node not in outflows)
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for payer, payee, amount in payments:
            contributions[payee] += scores[payer] * amount / outflows[payer]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    in_degrees = Counter(payee for _, payee, _ in payments)

    actual = collect_rows(account_flow_rank(spark, data_dir))
    assert {node: score for node, score, _ in actual} == pytest.approx(scores, rel=1e-9)
    assert sorted(row[::2] for row in actual) == sorted(
        (node, in_degrees[node]) for node in nodes
    )


def test_exposure_hops_match_breadth_first_search(spark, data_dir):
    account_ids = {
        key
        for (key,) in fetch_sql_rows(data_dir, "SELECT account_id FROM bank_account")
    }
    bad_loan_rows = fetch_sql_rows(
        data_dir, "SELECT account_id FROM bank_loan WHERE status IN ('B', 'D')"
    )
    payees_by_payer = defaultdict(list)
    for payer, payee, _ in fetch_sql_rows(data_dir, PAYMENTS_SQL):
        payees_by_payer[payer].append(payee)
    # Sort the initial queue by source so that ties in distance resolve to the lowest source ID.
    queue = sorted(
        {
            (account, 0, account)
            for (account,) in bad_loan_rows
            if account in account_ids
        }
    )
    unvisited = account_ids.difference(account for account, _, _ in queue)
    for account, hops, source in queue:
        for payee in unvisited.intersection(payees_by_payer[account]):
            unvisited.remove(payee)
            queue.append((payee, hops + 1, source))
    assert_same_rows(collect_rows(bad_loan_exposure_hops(spark, data_dir)), queue)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = list(range(1000))
    shuffled_chain = random.Random(0).sample(range(1000, 1500), 500)
    edges = [
        edge
        for nodes in (chain, shuffled_chain)
        for edge in zip(nodes, nodes[1:], strict=False)
    ]
    edges += [(2500, spoke) for spoke in range(2000, 3000)] + [
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(
        connected_components(create_edges_df(spark, edges))
    ):
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-3, -2, -1],
        chain,
        sorted(shuffled_chain),
        list(range(2000, 3000)),
    ]


def test_nearest_origins_prefers_fewest_hops_over_lowest_id_in_directed_cycle(spark):
    cycle_edges = [(node, (node + 1) % 25) for node in range(25)]
    origins_df = make_df(spark, columns(node=INTEGER), {"node": 0}, {"node": 20})
    assert_same_rows(
        collect_rows(
            find_nearest_origins(create_edges_df(spark, cycle_edges), origins_df)
        ),
        [(node, node % 20, node // 20 * 20) for node in range(25)],
    )
