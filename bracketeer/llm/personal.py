"""Personal data in texts: patterns propose spans, checksums and ranges
confirm them, and words just before them move their score."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span, back to the match before it, in which its
#: context words count. They count for a whole list of matches.
CONTEXT_CHARS = 40
#: What stands between two members of a list.
LISTED = r"(?i)^[\s,;/|&+*\u2022\u2013-]*(?:(?:and|or)[\s,]+)?$"
#: Score from which a span of a kind that needs more than its pattern counts.
ACCEPTED = 0.5
#: Matches of a text that are summed up in one go (see ``sums_before``).
RUN = 256


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_ip(match: Column) -> Column:
    """Four numbers of at most 255, leading zeros ignored."""
    return F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
        "^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))


def is_card(match: Column) -> Column:
    return F.char_length(digits(match)).between(14, 19) & F.call_function("luhn_check", digits(match))


def is_phone(match: Column) -> Column:
    return F.char_length(digits(match)).between(10, 15)


def is_iban(match: Column) -> Column:
    """The account number, its first four letters put last and letters read
    as 10 to 35, leaves 1 when divided by 97."""
    bare = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4))
    values = F.transform(F.split(turned, ""), lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55))
    rest = F.aggregate(values, F.lit(0), lambda acc, v: (acc * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.char_length(bare).between(15, 34) & (rest == 1)


#: Countries by the length of their account numbers (IBAN), code included.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: The country says where a number ends, whatever word or number follows it.
IBAN = r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:%s)(?![A-Za-z0-9])" % "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_COUNTRIES.items())


class Kind(NamedTuple):
    """A kind of personal data. ``score`` is what a confirmed match has by
    itself; a context word before it adds half a point."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


#: In the order in which spans of one start are listed. Repetitions that
#: nothing can follow are possessive and starts are anchored, so that long
#: runs of letters or digits take linear time and no deep recursion.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_ip, 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", is_card, 0.8, "card|visa|payment|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", is_phone, 0.7, r"phone|call|\btel|mobile|fax"),
    Kind("iban", IBAN, is_iban, 0.8, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security"),
]
BASE = ("email", "ip", "card", "phone")


def sums_before(values: Column) -> Column:
    """For each element of an array of integers, the sum of those before it.
    Runs of ``RUN`` elements are summed apart, which keeps arrays short."""
    def scan(array: Column) -> Column:
        start = F.array(F.lit(0).cast("long"))
        return F.aggregate(array, start, lambda acc, v: F.array_append(acc, F.element_at(acc, -1) + v))

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / RUN).cast("int")),
                       lambda i: F.slice(values, i * RUN + 1, F.lit(RUN)))
    totals = F.transform(runs, lambda r: F.aggregate(r, F.lit(0).cast("long"), lambda acc, v: acc + v))
    moved = F.zip_with(runs, F.slice(scan(totals), F.lit(1), F.size(runs)),
                       lambda run, start: F.transform(F.slice(scan(run), F.lit(1), F.size(run)), lambda s: s + start))
    return F.flatten(moved)


def in_context(kind: Kind, gaps: Column) -> Column:
    """For each text before a match, whether a context word stands there or,
    if the text only joins members of a list, before the list."""
    near = F.transform(gaps, lambda g: F.when(F.lower(F.right(g, F.lit(CONTEXT_CHARS))).rlike(kind.context), "y")
                       .when(g.rlike(LISTED), "-").otherwise("n"))
    # One letter for each text: a "y" goes on through every "-" after it.
    return F.transform(F.split(F.regexp_replace(F.array_join(near, ""), r"y|(?!^)\G-", "y"), ""), lambda c: c == "y")


def score(kind: Kind, match: Column, near: Column) -> Column:
    """Score of a match from 0 to 1; 0 if it is not confirmed. ``near`` says
    whether it has a context word."""
    found = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, 0.5).otherwise(0.0))
    return F.when(kind.confirmed(match), found).otherwise(0.0)


def accepted(kind: Kind, value: Column) -> Column:
    return value > 0 if kind.name in BASE else value >= ACCEPTED


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body``
    names it; plans stay as long as the code."""
    return F.transform(F.array(value), body)[0]


def with_matches(text: Column, kind: Kind, body: Callable[[Column, Column], Column], otherwise: Column) -> Column:
    """``body`` of the texts before each match of a pattern and after the last
    one, and of the matches, as text and near (see ``score``); ``otherwise``
    where nothing matches."""
    def with_context(gaps: Column, found: Column) -> Column:
        return F.zip_with(found, F.slice(in_context(kind, gaps), F.lit(1), F.size(found)),
                          lambda m, near: F.struct(m.alias("text"), near.alias("near")))

    return bound(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, bound(F.split(text, kind.pattern, -1), lambda gaps: bound(
            with_context(gaps, found), lambda matches: body(gaps, matches)))).otherwise(otherwise))


def spans_of(text: Column, place: int) -> Column:
    """Accepted spans of one kind, with the place of the kind in ``KINDS``."""
    kind = KINDS[place]

    def spans(gaps: Column, found: Column) -> Column:
        sizes = F.zip_with(gaps, found, lambda g, m: F.char_length(g) + F.coalesce(F.char_length(m["text"]), F.lit(0)))
        starts = F.zip_with(gaps, sums_before(sizes), lambda g, s: s + F.char_length(g))
        scored = F.zip_with(starts, found, lambda start, m: F.struct(
            start.alias("start"), F.lit(place).alias("place"), (start + F.char_length(m["text"])).alias("end"),
            F.lit(kind.name).alias("kind"), score(kind, m["text"], m["near"]).alias("score"), m["text"].alias("text")))
        return F.filter(scored, lambda s: s["text"].isNotNull() & accepted(kind, s["score"]))

    return with_matches(text, kind, spans, F.lit(None))


def find_personal(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``spans``, an array of kind,
    start, end (code points, end exclusive), score and text, ordered by start
    and then as in ``KINDS``. A null text has no spans."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = F.flatten(F.array_compact(F.array(*(spans_of(text, i) for i in range(len(KINDS))))))
    fields = ("kind", "start", "end", "score", "text")
    return docs.select("doc_id", F.transform(
        F.sort_array(found), lambda s: F.struct(*(s[c].alias(c) for c in fields))).alias("spans"))


def masked(text: Column, kind: Kind) -> Column:
    """A text with the accepted matches of a kind replaced by its name."""
    def join(gaps: Column, found: Column) -> Column:
        return F.array_join(F.zip_with(gaps, found, lambda g, m: F.concat(g, F.when(m.isNull(), "").when(
            accepted(kind, score(kind, m["text"], m["near"])), f"[{kind.name.upper()}]").otherwise(m["text"]))), "")

    return bound(text, lambda t: with_matches(t, kind, join, t))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its
    kind in brackets, and with ``n_chars``, where there is one, brought up to
    date. Null texts stay null; other columns are kept as they are."""
    text = F.col("text")
    # Kinds whose matches may hold those of others go first.
    for name in ("email", "iban", "phone", "card", "ssn", "ip"):
        text = masked(text, next(k for k in KINDS if k.name == name))
    rows = docs.withColumn("text", text)
    return rows.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else rows
