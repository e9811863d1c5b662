"""Runs of repeating words equal those of a search through all periods."""

import random

from estrela.llm.periodic_runs import find_periodic_runs, periodic_runs, run_digests


def _by_all_periods(words):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period) and not any(
                    all(words[i] == words[i + smaller] for i in range(start, start + length - smaller)) for smaller in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _kept(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def _made_texts():
    random.seed(11)
    for _ in range(1500):
        words = [random.choice("abcde"[:random.choice([1, 2, 3, 5])]) for _ in range(random.randint(0, 70))]
        if random.random() < 0.5 and len(words) > 12:
            start, period = random.randrange(len(words) - 9), random.randint(1, 9)
            words[start:] = [words[start + (i - start) % period] for i in range(start, len(words))]
            words[random.randrange(len(words))] = random.choice("az")
        yield words


def test_runs_equal_a_search_through_all_periods():
    found = 0
    for words in _made_texts():
        expected = _by_all_periods(words)
        assert periodic_runs(words) == expected
        found += len(expected)
    assert found > 500


def test_long_runs_and_runs_inside_runs():
    words = [f"w{i % 997}" for i in range(9000)]
    assert periodic_runs(words) == [(0, 9000, 997)]
    assert periodic_runs((["a"] * 15 + ["b"]) * 3) == [(0, 15, 1), (0, 48, 16), (16, 15, 1), (32, 15, 1)]


def test_operator_on_odd_rows(spark, docs, no_docs, odd_rows):
    found = find_periodic_runs(docs).collect()
    assert len(found) == len(odd_rows) and not any(r.runs for r in found)
    assert {r.doc_id: r.collapsed for r in found if r.doc_id in (0, 1, 2, 8)} == {0: "", 1: "", 2: "", 8: "one two"}
    assert find_periodic_runs(no_docs).count() == 0


def test_longest_run_is_described(spark):
    texts = ["x " + "a b\n" * 6 + "c " * 12 + "d", "no run here", None]
    first, second, third = run_digests(find_periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).orderBy(
        "doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 1, 12, 2, 6000)
    assert tuple(second)[1:6] == tuple(third)[1:6] == (0, None, None, None, None)


def test_collapsed_texts_keep_the_first_period(spark):
    texts = [" ".join(words) for words in _made_texts()][:200]
    found = find_periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        words = texts[r.doc_id].split()
        assert r.collapsed == _kept(words, [tuple(run) for run in r.runs])
