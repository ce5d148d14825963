"""Quality rules, personal data and language of documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from bracketeer.llm import language, personal, rules


def test_rule_measurements(docs, odd, none):
    for r in rules.ledger(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = r.text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == sum(line in lines[:i] for i, line in enumerate(lines))
        assert bool(r.failed & rules.mask("base")) == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert rules.ledger(none).count() == 0 and rules.ledger(odd).count() == odd.count()


def test_policies_and_ablation(docs):
    ledger = rules.ledger(docs)
    failed = [r.failed for r in ledger.collect()]
    for r in rules.ablation(ledger).collect():
        bit = 1 << list(rules.RULES).index(r.rule)
        assert r.n_failed == sum(f & bit > 0 for f in failed)
        assert r.n_only == sum(f == bit for f in failed)
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == failed.count(0)


#: Made up for the test; no real person, card or account.
PERSONAL = [
    "write to a.b+c@mail.example.com, or x@y.z_d@e.fg; not a@b",
    "hosts 10.0.0.1 and 300.1.1.1, 1.2.3.4.5.6.7.8 or 001.002.003.0004",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111 2",
    "call +1 (555) 010-9999 now, +12 or +44 20 7946 0958.",
    "IBAN GB82 WEST 1234 5698 7654 32 is good, GB82WEST12345698765431 is not",
    "her ssn is 123-45-6789; the part number 123-45-6789 is none",
    "é👩‍👩‍👧 a@b.cd é +15550109999 4111111111111111", None, "", "no data", "a" * 50_000, "1" * 30_000, "1 " * 20_000,
    "a@b" + ".c" * 20_000, "1.2.3.4 " * 3000, "+" * 2000 + "1", "AB12" + " C" * 9000,
]


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """The four base kinds by their plain patterns."""
    out = []
    for place, pattern in enumerate((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                     r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            found = [int(c) for c in m[0] if c in "0123456789"]
            if place == 1 and any(len(p.lstrip("0")) > 3 or int(p) > 255 for p in m[0].split(".")):
                continue
            if place == 2 and not (14 <= len(found) <= 19 and sum(
                    d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(found))) % 10 == 0):
                continue
            if place == 3 and not 10 <= len(found) <= 15:
                continue
            out.append((m.start(), place, m.end()))
    return [(a, b, personal.BASE[p]) for a, p, b in sorted(out)]


def test_personal_data(spark, docs, odd, none):
    rng = random.Random(4)
    parts = ["a", "1", "12", ".", "@", "-", " ", "+", "4111111111111111", "x.y", "(", ")", "_", "255", "256", "é"]
    made = ["".join(rng.choices(parts, k=40)) for _ in range(1500)]
    texts = PERSONAL + made
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal.find_personal(rows).collect():
        text = texts[r.doc_id] or ""
        base = [(s.start, s.end, s.kind) for s in r.spans if s.kind in personal.BASE]
        # On one long run of letters the plain e-mail pattern takes minutes.
        assert base == ([] if text == "a" * 50_000 else plain_spans(text)), text[:80]
        assert all(text[s.start:s.end] == s.text for s in r.spans)
        if r.doc_id in (4, 5):
            assert [s.text for s in r.spans] == [["GB82 WEST 1234 5698 7654 32"], ["123-45-6789"]][r.doc_id - 4]
    assert personal.find_personal(none).count() == 0 and personal.find_personal(odd).count() == odd.count()


def test_account_numbers_before_other_words(spark):
    """The account numbers are examples from public documentation."""
    numbers = ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947",
               "FR14 2004 1010 0505 0001 3M02 606", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    after = [" Please pay", " BIC WESTGB2L", " 12 days", " A", ", B", " " + numbers[2], "\n7", ""]
    texts = [n + a for n in numbers for a in after]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal.find_personal(rows).collect():
        want = [numbers[r.doc_id // len(after)]] + [numbers[2]] * (r.doc_id % len(after) == 5)
        assert [s.text for s in r.spans if s.kind == "iban"] == want, texts[r.doc_id]
    for r in personal.redact(rows).collect():
        assert r.text == "[IBAN]" + after[r.doc_id % len(after)].replace(numbers[2], "[IBAN]")


def test_lists_of_numbers_after_one_label(spark):
    """Numbers are made up for the test. A label counts for its whole list,
    but not for what other words announce."""
    texts = {
        "SSN 123-45-6789, 234-56-7891": "SSN [SSN], [SSN]",
        "Social security numbers:\n- 123-45-6789\n- 234-56-7891\n- 345-67-8912 and 456-78-9123":
            "Social security numbers:\n- [SSN]\n- [SSN]\n- [SSN] and [SSN]",
        "ssn 000-45-6789; 234-56-7891, part 345-67-8912, 456-78-9123": "ssn 000-45-6789; [SSN], part 345-67-8912, 456-78-9123",
        "123-45-6789, 234-56-7891; ssn 345-67-8912": "123-45-6789, 234-56-7891; ssn [SSN]",
        "ssn" + " 123-45-6789," * 3000: "ssn" + " [SSN]," * 3000,
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in personal.redact(rows).orderBy("doc_id").collect()] == list(texts.values())
    found = [sum(s.kind == "ssn" for s in r.spans) for r in personal.find_personal(rows).orderBy("doc_id").collect()]
    assert found == [t.count("[SSN]") for t in texts.values()]


def test_redaction(spark, docs):
    rows = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in personal.redact(rows).collect()}
    assert found[0] == "write to [EMAIL], or [EMAIL][EMAIL]; not a@b"
    assert found[3] == "call [PHONE] now, +12 or [PHONE]."
    assert found[7] is None and found[9] == "no data"
    assert personal.redact(docs).columns == docs.columns
    # The masked number itself is context for the part number after it.
    left = personal.find_personal(personal.redact(rows)).where("doc_id != 5").selectExpr("sum(size(spans)) n").first().n
    assert left == 0


def test_language_of_held_out_texts(spark, vocabulary, odd, none):
    """Three invented languages with sounds of their own."""
    rng, path = random.Random(9), vocabulary("byte_bpe_multi_50k.tiktoken")
    sounds = {"aa": ["th", "ing", "er", "the"], "bb": ["sch", "en", "ung", "ei"], "cc": ["ción", "os", "ar", "que"]}
    rows = []
    for i in range(600):
        lang = list(sounds)[i % 3]
        words = ["".join(rng.choices(sounds[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))]
        rows.append((i, " ".join(words), lang))
    rows += [(1000, None, "aa"), (1001, "12 34 !", "bb"), (1002, "", None), (1003, "th" * 5000, None), (1004, "½ ² ٣", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.languages(docs, path).collect()}
    held = [i for i in range(600) if found[i].held_out]
    assert 100 < len(held) < 200
    assert sum(found[i].lang_pred == rows[i][2] for i in held) >= 0.98 * len(held)
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003, 1004)] == ["und", "und", "und", "aa", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.languages(none, path).count() == 0
    assert {r.lang_pred for r in language.languages(odd, path).collect()} == {"und"}


def test_forward_sums_all_cuts(vocabulary):
    """Against the sum over every way to cut a word into entries of the
    vocabulary file, long ones included, also where words are very long."""
    import base64

    import numpy as np

    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    entries = {base64.b64decode(line.split()[0]) for line in open(path, "rb")}
    pieces = language.pieces(path)
    chances = np.random.default_rng(1).random((pieces.other + 1, 2))

    def total(word: str) -> np.ndarray:
        sums = [np.zeros(2) for _ in range(len(word) + 1)]
        sums[0] = np.ones(2)
        for end in range(1, len(word) + 1):
            for start in range(end):
                part = word[start:end]
                if part.encode() in entries and part != " ":
                    sums[end] = sums[end] + sums[start] * chances[pieces.names.index(part)]
                elif len(part) == 1:
                    sums[end] = sums[end] + sums[start] * chances[pieces.other]
        return np.log(sums[-1])

    long = max(pieces.names, key=len)
    found = [" things", " international", long if long[0] == " " else " " + long, " ꙮth", " " + "thing" * 12]
    assert len(long) > 12 and np.allclose(language.forward(found, chances, path), [total(w) for w in found])
    endless = language.forward([" " + "th" * 5000, " th"], chances, path)
    assert np.isfinite(endless).all() and (endless[0] != endless[1]).all()
