"""Connected components of made-up links, within one task and over several rounds."""

import random

import pytest

from medledger.llm import components


def search(links):
    """Smallest reachable id, by plain search."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    label = {}
    for root in sorted(near):
        front = [root] if root not in label else []
        while front:
            node = front.pop()
            if node not in label:
                label[node] = root
                front.extend(near[node])
    return label


@pytest.mark.parametrize("per_task", [1_000_000, 20])
def test_components_equal_a_search(spark, monkeypatch, per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", per_task)
    some = random.Random(3)
    path = [(k, k + 1) for k in range(1000, 1040)]
    star = [(2000, k) for k in range(1900, 1960)]
    links = path + star + [(some.randrange(-90, 90), some.randrange(-90, 90)) for _ in range(90)]
    some.shuffle(links)
    got = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert len(got) == len({r.id for r in got})
    assert {r.id: r.component for r in got} == search([link for link in links if link[0] != link[1]])


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).collect() == []
