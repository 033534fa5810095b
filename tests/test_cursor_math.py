"""The parallel cursor's pieces against a plain sequential walk."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.operators.cursor import chunk_transfer, compose, interval_ends, walk
from loglens.settings import JobSettings


def sequential(times, ends, k=0):
    out = []
    for t in times:
        if t > ends[k % len(ends)]:
            k += 1
        out.append(k)
    return out


CONFIGS = [JobSettings(), JobSettings(first_start=82800, first_end=84000, step_seconds=1200)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=86399), max_size=300),
       st.integers(min_value=0, max_value=1), st.lists(st.integers(0, 300), max_size=4))
def test_chunks_compose_to_the_sequential_walk(times, which, cuts):
    ends = interval_ends(CONFIGS[which])
    t = np.array(times, dtype=np.int64)
    pieces = np.split(t, sorted(c for c in cuts if c <= len(t)))
    starts, total = compose([chunk_transfer(p, ends) for p in pieces], 0)
    got = np.concatenate([walk(p, ends, s) for p, s in zip(pieces, starts)]) if len(t) else []
    assert list(got) == sequential(times, ends)
    for r in range(0, len(ends), 37):
        assert total[r] == (sequential(times, ends, r)[-1] - r if times else 0)


def test_mostly_ordered_day_merges_walks():
    rng = np.random.default_rng(7)
    t = np.sort(rng.integers(0, 86400, 5000))
    late = rng.random(5000) < 0.02
    t[late] = np.maximum(0, t[late] - rng.integers(0, 900, late.sum()))
    ends = interval_ends(JobSettings())
    adv = chunk_transfer(t, ends)
    for r in (0, 5, 100, 287):
        assert adv[r] == sequential(t, ends, r)[-1] - r


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="abcdefgABCZ0123456789fghuvw #", max_size=60))
def test_pattern_prefilter_is_a_necessary_condition(text):
    import re

    from loglens.settings import PATTERN_PREFILTERS

    for pattern, prefilter in PATTERN_PREFILTERS.items():
        if re.search(pattern, text):
            assert re.search(prefilter, text)


def test_pattern_prefilter_keeps_long_runs():
    import re

    from loglens.settings import DEFAULT_PATTERN_REGEX, PATTERN_PREFILTERS

    # Made-up token with a run of 15 units embedded in noise.
    text = "x#" + "bf2Q7k" * 7 + "ae1!"
    assert re.search(DEFAULT_PATTERN_REGEX, text)
    assert re.search(PATTERN_PREFILTERS[DEFAULT_PATTERN_REGEX], text)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=86399), max_size=400),
       st.integers(min_value=0, max_value=1), st.integers(min_value=0, max_value=700))
def test_jumping_walk_equals_the_line_walk(times, which, start):
    from loglens.operators.cursor import walk_lines

    ends = interval_ends(CONFIGS[which])
    t = np.array(times, dtype=np.int64)
    assert list(walk(t, ends, start, min_lines=0)) == list(walk_lines(t, ends, start))


def test_jumping_walk_on_a_long_mostly_ordered_day():
    from loglens.operators.cursor import walk_lines

    rng = np.random.default_rng(11)
    t = np.sort(rng.integers(0, 86400, 50000))
    late = rng.random(50000) < 0.02
    t[late] = np.maximum(0, t[late] - rng.integers(0, 900, late.sum()))
    ends = interval_ends(JobSettings())
    assert (walk(t, ends, 0) == walk_lines(t, ends, 0)).all()
