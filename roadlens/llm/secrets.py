"""Secrets in texts: known forms, and strings whose characters look random.

All of it is column expressions. Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.planning import bind


@dataclass(frozen=True)
class Form:
    """A known form of secret: a pattern, and the least characters of one of its groups (0: all of it)."""

    kind: str
    pattern: str
    group: int
    least: int


@dataclass(frozen=True)
class RandomText:
    """Strings of one character class that are random by their entropy.

    A string is a run of at least `window` characters of the alphabet. It is found if some window of so
    many characters has an entropy of at least `bits` per character. If the alphabet has separators, as in paths
    and slugs, words, numbers and UUIDs between them are no part of a string (see ORDINARY).
    """

    kind: str
    alphabet: str
    bits: float
    window: int = 20
    separated: bool = False

    @property
    def pattern(self) -> str:
        return "[" + "".join("\\-" if c == "-" else c for c in self.alphabet) + "]{" + str(self.window) + ",}"


FORMS = (
    Form("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Form("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Form("hex", r"[0-9a-f]{24,}", 0, 24),
)
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
RANDOM = (
    RandomText("random_hex", "0123456789abcdefABCDEF", 3.0),
    RandomText("random_base64", _LETTERS.upper() + _LETTERS + "0123456789+/-_=", 3.75, separated=True),
)
_BETWEEN, _INSIDE = "[-+/_=]", "[A-Za-z0-9]"
_WORD = f"(?:[0-9]++[a-z]{{0,2}}+|[A-Z]?+[a-z]++[0-9]{{0,4}}+|[A-Z]++[0-9]{{0,4}}+)(?!{_INSIDE})"
#: What isn't random between separators: UUIDs, neighbouring words or numbers, and single ones of 5 characters or more.
#: A shorter one by itself stays, as a random string can have separators close to each other.
ORDINARY = (
    f"^{_BETWEEN}++|[-+/_]++$|{_BETWEEN}*+(?<!{_INSIDE})(?:[0-9a-fA-F]{{8}}(?:-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}(?!{_INSIDE})"
    f"|{_WORD}(?:{_BETWEEN}++{_WORD})++|(?={_INSIDE}{{5}}){_WORD}){_BETWEEN}*+"
)
#: Strings that look random but aren't secret: without digits or without letters, UUIDs, and stated examples.
ALLOWED = r"^[^0-9]*$|^[^A-Za-z]*$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|(?i:example|sample|placeholder|dummy)"

_FOUND = "array<struct<start:bigint,end:bigint,text:string,value:string>>"
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The running totals of an array by an associative function, such as a sum or a greatest value.

    Each pass combines every total with the one as many places before it as it spans, so there are log2(n) passes.
    """
    spans = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda span: span < F.size(values))
    return F.aggregate(spans, values, lambda done, span: F.transform(done, lambda x, i: F.when(i >= span, add(F.get(done, i - span), x)).otherwise(x)))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost matches that don't overlap: start, end, text, and the value of one group."""
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.split(text, pattern, -1).alias("gap"),
    )
    sizes = F.transform(found, lambda m: (F.length(m["gap"]) + F.coalesce(F.length(m["text"]), F.lit(0))).cast("long"))
    placed = bind(F.struct(found.alias("found"), sizes.alias("sizes")), _place)
    return F.when(text.rlike(pattern), placed).otherwise(F.array()).cast(_FOUND)


def _place(parts: Column) -> Column:
    """The matches among found (gap before it, text and value; the last one is only a gap), placed by their ends."""
    ends = F.arrays_zip(parts["found"].alias("m"), running(parts["sizes"], lambda a, b: a + b).alias("end"))
    return F.transform(
        F.filter(ends, lambda x: x["m"]["text"].isNotNull()),
        lambda x: F.struct((x["end"] - F.length(x["m"]["text"])).alias("start"), x["end"].alias("end"), x["m"]["text"].alias("text"), x["m"]["value"].alias("value")),
    )


def known_spans(text: Column, form: Form) -> Column:
    """The spans of one known form."""
    long_enough = F.filter(matches(text, form.pattern, form.group), lambda m: F.length(m["value"]) >= form.least)
    return F.transform(long_enough, lambda m: F.struct(F.lit(form.kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def _random_part(codes: Column, kind: RandomText) -> Column:
    """The first and the last position (from 1) at which a window of enough entropy ends, or nulls.

    codes holds each character's place in the alphabet. A window moves by one character out and one in, so
    only two counts change. With c the count of each character in a window of w characters, the entropy is
    log2(w) - sum(c * log2(c)) / w.
    """
    width, most = kind.window, (math.log2(kind.window) - kind.bits) * kind.window

    def move(state: Column, at: Column) -> Column:
        enters = F.element_at(codes, at)
        leaves = F.when(at > width, F.get(codes, at - width - 1)).otherwise(F.lit(0))
        gone = F.get(state["counts"], leaves)
        held = F.get(state["counts"], enters) - F.when(enters == leaves, 1).otherwise(0)
        total = state["total"] + F.when(leaves > 0, _weight(gone - 1) - _weight(gone)).otherwise(0.0) + _weight(held + 1) - _weight(held)
        counts = F.transform(state["counts"], lambda n, i: n + F.when(i == enters, 1).otherwise(0) - F.when((i == leaves) & (leaves > 0), 1).otherwise(0))
        return F.struct(counts.alias("counts"), total.alias("total"), *_seen(state, at, (at >= width) & (total <= most + 1e-9)))

    def _seen(state: Column, at: Column, random: Column) -> tuple[Column, Column]:
        return F.when(random, F.coalesce(state["first"], at)).otherwise(state["first"]).alias("first"), F.when(random, at).otherwise(state["last"]).alias("last")

    none = F.lit(None).cast("int")
    start = F.struct(F.array_repeat(F.lit(0), len(kind.alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"), none.alias("first"), none.alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, move, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def _between_ordinary(run: Column) -> Column:
    """The parts of a run (start, text) that ORDINARY leaves."""
    gaps = F.split(run["text"], ORDINARY, -1)
    cuts = F.concat(F.regexp_extract_all(run["text"], F.lit(ORDINARY), F.lit(0)), F.array(F.lit("")))
    sizes = F.zip_with(gaps, cuts, lambda gap, cut: (F.length(gap) + F.length(cut)).cast("long"))
    ends = F.arrays_zip(gaps.alias("gap"), cuts.alias("cut"), running(sizes, lambda a, b: a + b).alias("end"))
    return F.transform(ends, lambda x: F.struct((run["start"] + x["end"] - F.length(x["cut"]) - F.length(x["gap"])).alias("start"), x["gap"].alias("text")))


def random_spans(text: Column, kind: RandomText, allowed: str) -> Column:
    """The random parts of a text's strings of one character class, without those that `allowed` matches."""
    strings = F.transform(matches(text, kind.pattern), lambda m: F.struct(m["start"].alias("start"), m["text"].alias("text")))
    if kind.separated:
        strings = F.filter(F.flatten(F.transform(strings, _between_ordinary)), lambda m: F.length(m["text"]) >= kind.window)
    strings = F.filter(strings, lambda m: ~m["text"].rlike(allowed))
    coded = F.transform(strings, lambda m: F.struct(m["start"].alias("start"), F.transform(F.split(m["text"], ""), lambda c: F.position(c, F.lit(kind.alphabet))).alias("codes")))
    parts = F.transform(coded, lambda m: F.struct(m["start"].alias("start"), _random_part(m["codes"], kind).alias("part")))
    spans = F.transform(
        F.filter(parts, lambda m: m["part"]["first"].isNotNull()),
        lambda m: F.struct(F.lit(kind.kind).alias("kind"), (m["start"] + m["part"]["first"] - kind.window).alias("start"), (m["start"] + m["part"]["last"]).alias("end")),
    )
    return F.when(text.rlike(kind.pattern), spans).otherwise(F.array()).cast(SPANS)


def _replace(text: Column, spans: Column, put: Callable[[Column, Column, Column], Column]) -> Column:
    """The text with put(start, end, covered) for each span; `covered` is where the spans before it end.

    Pieces are cut from an encoding of four bytes a character, where a place is found at once.
    """
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def between(code: Column, start: Column, end: Column) -> Column:
        return F.decode(F.substring(code, (4 * start + 1).cast("int"), (4 * F.greatest(end - start, F.lit(0))).cast("int")), "UTF-32")

    def joined(x: Column) -> Column:
        ends = running(F.transform(x["spans"], lambda s: s["end"]), F.greatest)
        pieces = F.transform(
            F.arrays_zip(x["spans"].alias("s"), F.concat(F.array(F.lit(0).cast("long")), F.slice(ends, 1, F.size(ends) - 1)).alias("covered")),
            lambda p: F.concat(between(x["code"], p["covered"], p["s"]["start"]), put(p["s"]["start"], p["s"]["end"], p["covered"])),
        )
        return F.concat(F.array_join(pieces, ""), between(x["code"], F.array_max(ends), (F.length(x["code"]) / 4).cast("long")))

    parts = F.struct(by_start.alias("spans"), F.encode(text, "UTF-32").alias("code"))
    return F.when(F.size(spans) > 0, bind(parts, joined)).otherwise(text)


def _blank(text: Column, spans: Column) -> Column:
    """The text with a line feed for every character of the spans, so that all places stay."""
    return _replace(text, spans, lambda start, end, covered: F.repeat(F.lit("\n"), F.greatest(end - F.greatest(start, covered), F.lit(0)).cast("int")))


def find_secrets(docs: DataFrame, forms: tuple[Form, ...] = FORMS, random: tuple[RandomText, ...] = RANDOM, allowed: str = ALLOWED) -> DataFrame:
    """Add `secrets`: the spans (kind, start, end) of secrets in `text`, by start and then in the order of kinds.

    Known forms come first among the kinds, then random strings. Those are looked for in what the earlier kinds'
    spans leave of the text, so no secret is listed again, and one that follows another in the same run is found. A null or empty text has none. All rows and columns stay;
    a column already named secrets is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    known = [known_spans(text, form) for form in forms]
    found = docs.withColumn("secrets", F.concat(*known).cast(SPANS) if known else F.array().cast(SPANS))
    for kind in random:
        found = found.withColumn("secrets", F.struct(F.col("secrets").alias("spans"), _blank(text, F.col("secrets")).alias("rest")))
        found = found.withColumn("secrets", F.concat("secrets.spans", random_spans(F.col("secrets.rest"), kind, allowed)))
    order = F.array(*(F.lit(x.kind) for x in (*forms, *random)))
    ranked = F.array_sort(F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.withColumn("secrets", F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret found in `text`, with overlapping spans as one; other texts and columns stay as they are."""
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"))
    masked = _replace(F.col("text"), F.col("secrets"), lambda start, end, covered: F.when(start >= covered, mask).otherwise(""))
    return found.select(F.col("row").withField("text", masked).alias("row")).select("row.*")
