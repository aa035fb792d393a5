import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from feedlens.lineage import materialize, get_shared_dir
from feedlens.llm.arrays import from_lists, mixed, offsets_to_segment_ids, concat_ranges
from feedlens.llm.corpus import ScratchTable
from feedlens.llm.linking import linked_groups
from feedlens.llm.sharing import SharedOccurrences, find_shared_keys
from feedlens.operators.frames import create_literal_df
from tests.llm.brute_force import find_connected_components
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("destinations, shuffles", [(5000, 2), (3, 6)])
def test_find_shared_keys_handles_hot_key(spark, monkeypatch, destinations, shuffles):
    monkeypatch.setattr("feedlens.llm.sharing._MOST_DESTINATIONS", destinations)
    rng = random.Random(1)
    owners = [-(2**63), 2**63 - 1, *range(-150, 150)]
    keys_by_owner = {
        n: rng.choices(range(1, 4000), k=8) + [0, 0] * (n % 3 == 0) for n in owners
    }

    def extract_occurrences(batch):
        keys, offsets = from_lists(batch["held"])
        return (
            mixed(keys.astype(np.uint64)),
            offsets_to_segment_ids(offsets),
            concat_ranges(0, np.diff(offsets)),
        )

    owners_by_key, expected = defaultdict(set), []
    for owner, keys in keys_by_owner.items():
        for key in keys:
            owners_by_key[key].add(owner)
    for owner, keys in sorted(keys_by_owner.items()):
        if positions := [
            pos for pos, key in enumerate(keys) if len(owners_by_key[key]) > 1
        ]:
            expected += [
                (owner, pos, min(owners_by_key[keys[pos]]) < owner) for pos in positions
            ]

    input_df = create_literal_df(
        spark, keys_by_owner.items(), "owner long, held array<long>"
    ).repartition(3)
    result = find_shared_keys(
        input_df, "owner", extract_occurrences, expected_keys=20_000_000
    )
    assert (
        get_physical_plan(result).count("Exchange")
        == get_physical_plan(input_df).count("Exchange") + shuffles
    )
    result = result.sort("owner").toArrow()
    _, row_indices, positions, has_earlier_owner = SharedOccurrences.of(
        result["shared"]
    )
    assert (
        list(zip(result["owner"].to_numpy()[row_indices], positions, has_earlier_owner))
        == expected
    )
    assert sum(result["count"].to_pylist()) == len(expected)


@pytest.mark.parametrize("block_items", [4, 500])
def test_linked_groups_match_brute_force_regardless_of_block_size(spark, block_items):
    class AbsoluteDifferenceMatcher:
        def __init__(self, payloads):
            self.values = [int(payload) for payload in payloads]

        def plausible(self, item, candidates):
            return np.ones(len(candidates), bool)

        def linked(self, item, candidate):
            return abs(self.values[item] - self.values[candidate]) <= 2

    rng = random.Random(2)
    values = dict(enumerate(rng.sample(range(160), 80)))
    candidate_groups = [range(60), range(55, 80), [3]]
    pairs = [(a, b) for group in candidate_groups for a in group for b in group]
    expected_edges = [(a, b) for a, b in pairs if 0 < values[a] - values[b] <= 2]

    members = [
        (group_id, node)
        for group_id, group in enumerate(candidate_groups)
        for node in group
    ]
    items = [(node, str(value).encode()) for node, value in values.items()]
    labels_df = linked_groups(
        create_literal_df(spark, members, "circle long, node long"),
        materialize(create_literal_df(spark, items, "node long, payload binary")),
        AbsoluteDifferenceMatcher,
        block_items,
    )
    assert find_connected_components(
        values, collect_sorted_rows(labels_df)
    ) == find_connected_components(values, expected_edges)


def test_scratch_table_drop_removes_only_its_own_directory(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    retained_table = ScratchTable(spark.range(3))
    dirs_before = set(shared_dir.glob("scratch-*"))
    ScratchTable(spark.range(5)).drop()
    assert (
        set(shared_dir.glob("scratch-*")) == dirs_before
        and retained_table.rows.count() == 3
    )
