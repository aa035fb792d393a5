import random
from itertools import pairwise

from feedlens.plans.split_checks import contact_clusters
from tests.datasets import message, write_tables
from tests.support import collect_sorted_rows, session_with


def test_finds_chain_and_star_components_split_across_tasks(spark, tmp_path):
    chain = random.Random(1).sample(range(-500, 500), 1000)
    leaves = range(2000, 2300)
    edges = [*pairwise(chain), *((2**63 - 1, leaf) for leaf in leaves)]
    messages = [
        message(*endpoints) for edge in edges for endpoints in (edge, edge[::-1])
    ]
    messages += [message(0, 2000), message(7, 7), message(7, None)]
    small_batch_session = session_with(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )

    clusters_df = contact_clusters(
        small_batch_session, write_tables(tmp_path, message_actions=messages)
    )
    expected = [
        (user, 1 if user in (chain[0], chain[-1]) else 2, -500, 1000) for user in chain
    ]
    expected += [(leaf, 1, 2000, 301) for leaf in leaves] + [
        (2**63 - 1, 300, 2000, 301)
    ]
    assert collect_sorted_rows(clusters_df) == sorted(expected)
