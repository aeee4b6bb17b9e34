"""Families of texts whose similarities lie close to the limit, against a comparison of all pairs."""

import random

import pytest

pytest.importorskip("pyarrow")

from mercurio.llm.near_duplicates import near_groups


def family(chance, first_id, members):
    """Made-up texts: one list of words, with words replaced and the end cut or lengthened."""
    base = [f"f{first_id}w{i}" for i in range(chance.randint(60, 160))]
    for number in range(members):
        words = base[:len(base) - chance.randint(0, 8)] + [f"e{number}x{i}" for i in range(chance.randint(0, 6))]
        for _ in range(chance.randint(0, 3)):
            words[chance.randrange(len(words))] = f"n{chance.randint(0, 5)}"
        yield first_id + number, " ".join(words)


@pytest.mark.parametrize("width, similarity", [(4, 85), (5, 80)])
def test_families_at_the_limit_match_all_pairs(spark, width, similarity):
    chance = random.Random(width)
    rows = [row for first in range(0, 400, 50) for row in family(chance, first, 40)]
    sets = {i: {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} for i, w in ((i, t.split()) for i, t in rows)}
    linked = {i: [j for j in sets if 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j])] for i in sets}
    smallest = {}
    for start in sorted(sets):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in smallest:
                smallest[node] = start
                waiting += linked[node]
    assert len(set(smallest.values())) > 8  # some members stay apart from their family
    found = near_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=width, similarity=similarity)
    assert {r.doc_id: r.component_id for r in found.collect()} == smallest
