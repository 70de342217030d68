"""Benchmark passages planted into texts, with and without edits."""

import random

import numpy as np

from tickframe.llm.decontamination import banded_distances, benchmark_passages


def edit_distance_in(passage: bytes, text: bytes) -> int:
    cost = [0] * (len(text) + 1)
    for i, p in enumerate(passage):
        new = [i + 1]
        for j, t in enumerate(text):
            new.append(min(cost[j] + (p != t), cost[j + 1] + 1, new[j] + 1))
        cost = new
    return min(cost)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(n))


def test_banded_distance_is_the_edit_distance():
    rng = random.Random(1)
    for _ in range(60):
        passage = bytes(rng.choices(b"abc", k=30))
        other = bytearray(passage)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(other))
            other[at : at + rng.randint(0, 1)] = rng.choice([b"", b"x", b"a"])
        text = bytes(rng.choices(b"abc", k=6)) + bytes(other) + bytes(rng.choices(b"abc", k=6))
        (got,), _ = banded_distances([np.frombuffer(passage, np.uint8)], [np.frombuffer(text, np.uint8)], 30)
        if edit_distance_in(passage, text) <= 3:
            assert got == edit_distance_in(passage, text)


def test_finds_planted_passages_and_nothing_else(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, n).capitalize() + ".") for i, n in enumerate([8, 20, 45, 70, 12])]
    items += [(90, None), (91, ""), (92, "short"), (None, prose(rng, 20))]
    docs, expected = [(0, None), (1, ""), (2, "..."), (3, prose(rng, 40_000))], set()
    for d in range(10, 60):
        text, i = prose(rng, rng.randint(0, 200)), rng.randrange(5)
        passage = list(items[i][1])
        kind = d % 5
        if kind < 4:
            edits = (0, 0, len(passage) // 40, len(passage) // 25)[kind]
            for _ in range(edits):
                passage[rng.randrange(len(passage))] = rng.choice("xyz")
            planted = "".join(passage)
            if kind == 1:
                planted = planted.upper().replace(" ", "  \n") + "é"
            text = f"{text} {planted}, {prose(rng, 30)}"
            expected.add((d, i))
        docs.append((d, text))
    both = f"{items[1][1]} {items[3][1]}"
    docs += [(70, both), (70, both)]
    expected |= {(70, 1), (70, 3)}
    got = benchmark_passages(
        spark.createDataFrame([(d, t, d) for d, t in docs], "doc_id long, text string, item_id long"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected
    assert len(got) == len(expected) + 2
    texts = dict(docs)
    for r in got:
        if r.edits == 0:
            part = texts[r.doc_id].encode()[r.start : r.end].decode().lower().split()
            assert " ".join(part).strip(".") == items[r.item_id][1].lower().strip(".")


def test_equals_the_edit_distance_to_every_text(spark):
    rng = random.Random(4)
    opening = "which of the following statements about the answer is true "
    items = [opening * (i % 2) + prose(rng, rng.randint(3, 12)) for i in range(40)]
    docs = [opening * 8, opening + prose(rng, 10)]
    for _ in range(40):
        part = list(rng.choice(items))
        for _ in range(rng.randint(0, len(part) // 12)):
            part[rng.randrange(len(part))] = rng.choice(["", "x", "ab"])
        docs.append(" ".join(f"{prose(rng, rng.randint(0, 6))} {''.join(part)} {prose(rng, rng.randint(0, 6))}".split()))

    def within(passage, text):
        allowed = min(len(passage) // 20, (len(passage) - 12) // 12)
        return edit_distance_in(passage.encode(), text.encode()) <= allowed

    expected = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if len(item) >= 12 and within(item, text)}
    got = benchmark_passages(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected
    assert 10 < len(expected) < 60


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a text that has nothing in it")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages(docs, items).count() == 0
    assert benchmark_passages(docs.limit(0), items).count() == 0
