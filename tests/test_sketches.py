"""Approximate and exact distribution reports against brute force."""

import collections
import math

from geotone.operators import graph
from geotone.sources.tables import read_table


def test_country_groups_match_union_find(spark, sf001):
    log = read_table(spark, sf001, "event_log")
    got = {r.country_code: (r.group_id, r.group_size) for r in graph.linked_country_groups(log).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_url = collections.defaultdict(set)
    for r in log.select("country_code", "source_url").collect():
        find(r.country_code)
        if r.source_url is not None:
            by_url[r.source_url].add(r.country_code)
    for cs in by_url.values():
        cs = sorted(cs)
        for c in cs[1:]:
            parent[find(c)] = find(cs[0])
    groups = collections.defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    expect = {c: (min(g), len(g)) for g in groups.values() for c in g}
    assert got == expect
