"""Trees of many groups of strings, a bounded number at a time."""

import numpy as np
import pytest

pa = pytest.importorskip("pyarrow")
context_tree = pytest.importorskip("amrscope.llm.context_tree")


def test_trees_hold_some_groups_at_a_time():
    texts = [bytes([97 + i % 7, 97 + i % 5, 97 + i % 3, 97 + i % 11]) for i in range(500)]
    strings, times = np.unique(context_tree.text_strings(texts)[0], return_counts=True)
    rows = pa.RecordBatch.from_pydict(context_tree.by_group(strings, times))
    largest = np.unique(strings >> context_tree.GROUP_SHIFT, return_counts=True)[1].max()
    found = list(context_tree.group_trees([rows], int(largest)))
    assert len(found) > 1 and max(len(own) for own, _ in found) <= largest
    assert (np.concatenate([own for own, _ in found]) == strings).all()
    # the same chances as from all groups together
    whole = context_tree.BitTrees(strings, times.astype(float), 2).chance_of_one()
    assert np.allclose(np.concatenate([tree.chance_of_one() for _, tree in found]), whole)


def test_lists_are_added_up_by_whole_groups_within_the_limit():
    made_up = [b" ".join(b"%d" % (i * i * k) for i in range(400)) for k in (3, 7, 11)]
    lists = [np.unique(context_tree.text_strings([text])[0], return_counts=True) for text in made_up]
    strings, times = map(list, zip(*lists))
    whole = context_tree.add_up(strings, times)
    parts = list(context_tree.add_up_groups(strings, times, 500))
    assert len(parts) > 3
    assert max(len(own) for own, _ in parts) < len(whole[0]) / 2
    for k in range(2):
        assert np.array_equal(np.concatenate([part[k] for part in parts]), whole[k])
    groups = [set((own >> context_tree.GROUP_SHIFT).tolist()) for own, _ in parts]
    assert sum(map(len, groups)) == len(set().union(*groups))
