"""Periodic runs, fill-in-the-middle texts and personal data against plain Python, on texts and identifiers made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.llm import fill_middle
from roadlens.llm.fill_middle import ChunkSummaries, fill_in_middle, restore_text
from roadlens.llm.jobs import run_report
from roadlens.llm.periodic_runs import periodic_runs, runs_of_rows
from roadlens.llm.personal_data import KINDS, PlainText, known_forms, mask_personal_data, personal_data, personal_spans

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a b\n", "\x1c \x85 x", "é È 中文\nß", "a  b\t\tc ", "word " * 3000, "x y " * 40 + "z"]


def brute_runs(words, least):
    """Every maximal stretch with a period, kept with its smallest one."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(least, 2 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def runs_found(rows, least):
    bounds = np.cumsum([0, *map(len, rows)])
    row, start, length, period = runs_of_rows(np.array([w for r in rows for w in r], np.int64), bounds, least)
    return [[(int(s - bounds[i]), int(n), int(p)) for s, n, p in zip(start[row == i], length[row == i], period[row == i])] for i in range(len(rows))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), max_size=5), st.integers(4, 12))
def test_runs_match_all_periods(rows, least):
    assert runs_found(rows, least) == [brute_runs(r, least) for r in rows]


def test_runs_of_known_sequences():
    fibonacci, thue_morse = [0], [0]
    while len(fibonacci) < 600:
        fibonacci = [y for x in fibonacci for y in ([0, 1] if x == 0 else [0])]
    while len(thue_morse) < 512:
        thue_morse += [1 - x for x in thue_morse]
    rng = random.Random(5)
    tail = [rng.randrange(50) for _ in range(70)]
    nested = ([1] * 9 + [2]) * 12 + tail * 3 + [7] * 200
    rows = [fibonacci, thue_morse, nested, nested, list(range(300)), []]
    assert runs_found(rows, 12) == [brute_runs(r, 12) for r in rows]


def test_collapsed_texts(spark):
    rows = [*ODD_TEXTS, "so " + "very very\tmuch " * 9 + " it is", "a b c d e f " * 2 + "a"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("runs", F.lit(1))
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    for i, text in enumerate(rows):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = brute_runs(words, 12)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)
    report = {r.doc_id: r for r in run_report(docs).collect()}
    last = report[len(rows) - 1]
    assert (last.n_runs, last.start, last.length, last.period, last.exponent_milli) == (1, 0, 13, 6, 2166)
    assert last.runs_sha256 == hashlib.sha256(b"0,13,6\n").hexdigest()
    assert report[0].n_runs == 0 and report[0].length is None and report[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(docs.limit(0)).collect() == []


def brute_middle(doc_id, text, seed, percent, suffix_first):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_plain_python(spark, monkeypatch):
    rng = random.Random(11)
    pieces = ["\n", "é", "中文 ", "word ", "<P", ">", "<S>", "x\n", "<", "\r\n", "a long line of words, shared by texts\n"]
    texts = [*ODD_TEXTS, "<P", "ab<M>", "abc<"]
    texts += ["".join(rng.choices(pieces, [9, 3, 3, 9, 0.1, 0.1, 0.03, 5, 0.1, 2, 9], k=rng.randrange(400))) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "x\ny"), (3, "\n\n")], "doc_id long, text string").withColumn("form", F.lit("?"))
    for percent, suffix_first in ((100, 50), (60, 10)):
        made = fill_in_middle(docs, 7, percent, suffix_first)
        rows = made.withColumn("restored", restore_text(F.col("output"), F.col("form"))).collect()
        expected = [brute_middle("" if i is None else i, t or "", 7, percent, suffix_first) for i, t in [*enumerate(texts), (None, "x\ny"), (3, "\n\n")]]
        assert sorted((r.doc_id is None, r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in rows if r.doc_id is not None) == sorted(
            (False, i, *e, t or "") for (i, t), e in zip([*enumerate(texts), (None, ""), (3, "\n\n")], expected) if i is not None
        )
        assert {r.form for r in rows} == {"plain", "psm", "spm"}
        assert [tuple(r)[1:6] for r in rows if r.doc_id is None] == [expected[-2]]
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_markers_are_found_across_chunks(monkeypatch):
    monkeypatch.setattr(fill_middle, "chunk_ends", lambda data: np.arange(1, len(data)))  # chunks of one byte
    texts = [b"a<P>", b"<S", b">", b"", b"<M><", b"P>\nx"]
    edges = np.cumsum([0, *map(len, texts)])
    block = fill_middle._Block(np.frombuffer(b"".join(texts), np.uint8), edges, ChunkSummaries(5))
    assert [block.count(i) for i in range(len(texts))] == [(1, True), (1, False), (1, False), (0, False), (1, True), (2, False)]


def test_shared_text_is_cut_alike():
    rng = np.random.default_rng(2)
    shared, first, second = (rng.integers(32, 127, n, dtype=np.uint8) for n in (20_000, 3_000, 777))
    ends = [fill_middle.chunk_ends(np.concatenate([own, shared])) - len(own) for own in (first, second)]
    inner = [e[e >= 32].tolist() for e in ends]
    assert inner[0] == inner[1] and 15 < len(inner[0]) < 80


# The plain forms, written as they are defined.
FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["@", ".", "a", "b-", "_", "1", "255", "300", "007", " ", "+", "4111 1111 1111 1111", "(", "-", "é", "+1 555 0100 200"]), max_size=30).map("".join))
def test_plain_forms_match_their_definition(text):
    expected = sorted((m.start(), KINDS.index(kind), m.end()) for kind, (pattern, good) in FORMS.items() for m in re.finditer(pattern, text) if good(m[0]))
    assert known_forms(text) == expected
    assert [s[:3] for s in personal_data(text) if not s[3]] == expected


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(at)mail.example.org"),
        ("email", "jo at mail dot example dot org"),
        ("email", "jo@example (dot) com"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "jо@exаmple.cоm"),  # with Cyrillic letters
        ("email", "jo​@exam​ple.com"),
        ("ip", "10 dot 0 dot 0 dot 12"),
        ("ip", "١٩٢.١٦٨.٠.١"),
        ("card", "four one one one 1111 1111 1111"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "plus four nine three zero one two three four five six seven"),
        ("phone", "two zero two, five five five, zero one zero zero"),
        ("phone", "+49 three zero one 2345678"),
    ],
)
def test_disguised_data_is_found_in_place(kind, disguised):
    text = f"Es gilt: né à {disguised}, bis dann."
    start = text.index(disguised)
    assert personal_data(text) == [(start, KINDS.index(kind), start + len(disguised), True)]
    assert mask_personal_data(text, personal_data(text)) == f"Es gilt: né à [{kind}], bis dann."


@pytest.mark.parametrize(
    "text",
    [
        "Meet us at noon dot Bring friends.",
        "We met at example.com headquarters (at last). See [at] the end.",
        "One two three, one two three, and one dot two.",
        "Встретимся в парке. Версия 1.2.3 от 2024-05-06, 12:30.",
        "ISBN 978-3-16-148410-0 and order 1234 5678 9012.",
        "one " * 200,
    ],
)
def test_clean_texts_are_left_alone(text):
    assert personal_data(text) == []


def test_long_runs_take_linear_time():
    for piece in ("1", "a", "1.", " ", "+1", "a@", "(", "one ", "one", "​", "1 ", "-"):
        personal_data(piece * 100_000)


def test_plainly_written_spans_stay(spark):
    text = "a@b.example, a [at] c [dot] example, +1 (202) 555-0100"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: [(s.kind, text[s.start : s.end], s.disguised) for s in r.spans] for r in docs.select("doc_id", personal_spans(F.col("text")).alias("spans")).collect()}
    assert rows == {1: [("email", "a@b.example", False), ("email", "a [at] c [dot] example", True), ("phone", "+1 (202) 555-0100", False)], 2: [], 3: []}
    assert PlainText("abc").changed is False
