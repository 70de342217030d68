"""Both substring deduplications against a table of all windows."""

import random
import re

import pytest
from pyspark import TaskContext

from tickframe.llm import repeats, substring_dedup, suffix_array_dedup
from tickframe.llm.substring_dedup import drop_repeated_words
from tickframe.llm.suffix_array_dedup import drop_repeated_bytes


def brute_force(units_of, window):
    """Marks removed units, document by document in order of id."""
    seen, gone = {}, {}
    for doc, units in sorted(units_of.items()):
        gone[doc] = [False] * len(units)
        for i in range(len(units) - window + 1):
            if seen.setdefault(tuple(units[i : i + window]), (doc, i)) != (doc, i):
                gone[doc][i : i + window] = [True] * window
    return gone


def texts():
    rng = random.Random(12)
    words = [f"{a}{b}" for a in ("the", "ré", "x", "long-") for b in range(30)]
    prose = lambda n: rng.choice([" ", "  ", "\n"]).join(rng.choices(words, k=n))
    passages = [prose(n) for n in (10, 25, 40, 90)]
    out = [None, "", " ", "word", "a " * 400, "ab" * 300, prose(20_000)]
    for _ in range(150):
        parts = [prose(rng.randint(0, 60)) for _ in range(3)]
        out.append(f"{parts[0]} {rng.choice(passages)} {parts[1]}{rng.choice(passages)} {parts[2]}")
    out += out[20:30] * 3 + [f"{out[40][:300]}{out[41][200:]}"]
    rng.shuffle(out)
    return {i * 5 - 40: t for i, t in enumerate(out)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in texts().items()] + [(None, "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, prefix string").repartition(5)


def test_words(docs):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts().items()}
    for window in (20, 5):
        gone = brute_force(words, window)
        got = {r.doc_id: r for r in drop_repeated_words(docs, window).collect()}
        assert got.keys() == words.keys()
        for i, own in words.items():
            kept = " ".join(w for w, x in zip(own, gone[i], strict=True) if not x)
            assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(own), sum(gone[i]), kept)


def test_bytes(docs):
    data = {i: (t or "").encode() for i, t in texts().items()}
    gone = brute_force(data, 100)
    got = {r.doc_id: r for r in drop_repeated_bytes(docs, 100).collect()}
    assert got.keys() == data.keys()
    for i, own in data.items():
        kept = bytes(b for b, x in zip(own, gone[i], strict=True) if not x)
        spans = len(re.findall("1+", "".join("01"[x] for x in gone[i])))
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(own), sum(gone[i]), spans, kept)


@pytest.mark.parametrize("module, drop, phrase", [(substring_dedup, "drop_repeated_words", 12), (suffix_array_dedup, "drop_repeated_bytes", 10)])
def test_no_task_compares_all_texts_around_one_phrase(spark, monkeypatch, tmp_path, module, drop, phrase):
    rng = random.Random(5)
    prose = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    middle, long = prose(phrase), prose(40)
    texts = {i: f"{prose(30)} {long if i % 9 == 0 else middle} {prose(30)}" for i in range(300)}
    texts |= {300 + i: texts[i] for i in range(0, 40, 2)}
    by_words = module is substring_dedup
    gone = brute_force({i: t.split() if by_words else t.encode() for i, t in texts.items()}, 20 if by_words else 100)
    usual = module.later_windows

    def watched(*args):
        run = usual(*args)

        def counted(batches):
            held = list(batches)
            prefixes = [p for b in held for p, c in zip(b.column("prefix").to_pylist(), b.column("content").to_pylist(), strict=True) if c]
            most = max(map(prefixes.count, set(prefixes)), default=0)
            (tmp_path / str(TaskContext.get().partitionId())).write_text(str(most))
            yield from run(iter(held))

        return counted

    monkeypatch.setattr(module, "later_windows", watched)
    monkeypatch.setattr(repeats, "CROWD", 50)
    # Twice the first row: copies of a document count once.
    docs = spark.createDataFrame([*texts.items(), (0, texts[0])], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.n_removed for r in getattr(module, drop)(docs).collect()}
    assert got == {i: sum(x) for i, x in gone.items()}
    assert max(int(f.read_text()) for f in tmp_path.iterdir()) <= 50


@pytest.mark.parametrize("drop, unit", [(drop_repeated_words, str.split), (drop_repeated_bytes, str.encode)])
def test_a_common_passage_goes_although_its_surroundings_differ(spark, monkeypatch, drop, unit):
    monkeypatch.setattr(repeats, "CROWD", 40)
    rng = random.Random(9)
    prose = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    before, phrase, after = prose(25), prose(22), prose(25)
    # Some texts share more than the phrase, and not all share the same part of it.
    texts = {
        i: " ".join(prose(9) + before[rng.randrange(26) if i % 3 else 25 :] + phrase[rng.randrange(4) :] + after[: rng.randrange(26) if i % 5 else 0] + prose(9))
        for i in range(250)
    }
    gone = brute_force({i: unit(t) for i, t in texts.items()}, 20 if unit is str.split else 100)
    got = {r.doc_id: r.n_removed for r in drop(spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4)).collect()}
    assert got == {i: sum(x) for i, x in gone.items()}


def test_empty_table_and_repeated_rows(spark):
    passage = " ".join(map(str, range(60)))
    rows = spark.createDataFrame([(1, passage), (1, passage), (2, passage)], "doc_id long, text string")
    for drop in (drop_repeated_words, drop_repeated_bytes):
        assert drop(rows.limit(0)).count() == 0
        assert sorted((r.doc_id, r.n_removed > 0) for r in drop(rows).collect()) == [(1, False), (1, False), (2, True)]
