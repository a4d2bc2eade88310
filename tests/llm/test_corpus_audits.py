"""Audits and clean-up of whole document tables, against plain Python versions."""

import itertools
import re
from collections import Counter, defaultdict

import numpy as np

from rillflow.llm import filter_interactions, repeated_passages, source_divergence

DOCS = "doc_id long, text string, lang string, source string"


def brute_divergence(rows):
    """Rows of the divergence audit from (doc_id, text, lang, source), term by term."""
    uses, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        uses[lang, source].update(terms)
        documents[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}

        def difference(p, q):
            return (p - q) ** 2 // (p + q)

        usual = shares(sum((uses[lang, s] for s in sources), Counter()))
        own = {s: shares(uses[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(difference(own[s][t], own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-difference(own[s][t], usual[t]), t.encode()) for t in kept
                     if uses[lang, s][t] and own[s][t] > usual[t]]
            out += [(lang, s, "pair", i.decode(), -v, n) for n, (v, i) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", i.decode(), -v, n) for n, (v, i) in enumerate(sorted(terms)[:10], 1)]
    return sorted(out)


def test_divergence_equals_term_by_term_counts(spark):
    """Made-up texts: long words with common beginnings, other scripts, nulls, repeated rows, a language without terms."""
    rng = np.random.default_rng(4)
    words = ["a", "of", "inter", "internal", "internally", "internationalization", "internationalizations",
             "Über", "ÜBER", "日本語", "x1y", *(f"rare{chr(97 + i)}" for i in range(20))]
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 30), p=np.r_[np.full(11, 0.08), np.full(20, 0.006)])),
             ["en", "de"][i % 2], f"s{i * i % 5}") for i in range(120)]
    rows += [(200, None, "en", None), (201, "", None, "s1"), (202, "only one", "fr", "s1"), (203, "", "fr", "s2"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, DOCS)
    found = source_divergence.compare_sources(docs.withColumn("term", docs.text))
    assert sorted(map(tuple, found.collect())) == brute_divergence(rows)
    assert source_divergence.compare_sources(docs.limit(0)).collect() == []


def brute_filters(rows, labels):
    """Rows of the filter audit, by running each order over all documents."""
    def failures(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                "E": any(other < doc_id and (t or "") == text for other, t, _ in rows)}

    judged = [(lang or "", failures(i, text or ""), *labels.get(i, (0, 0))) for i, text, lang in rows]
    out, shapley = [], Counter()
    for part in {lang for lang, *_ in judged}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [row for row in judged if row[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [row for row in left if row[1][letter]]
                redundant = sum(row[1][letter] for row in gone)
                alone = sum(row[1][letter] and sum(row[1].values()) == 1 for row in left + gone)
                left, gone = [row for row in left if not row[1][letter]], gone + removed
                shapley[part, letter] += len(removed)
                out.append((part, order, step, len(left), len(removed), redundant, alone,
                            sum(row[2] == 1 for row in removed), sum(row[3] == 1 for row in removed)))
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in out)


def test_filter_audit_equals_running_every_order(spark):
    """Made-up texts around each limit, with copies, nulls, repeated rows and a language of one document."""
    rng = np.random.default_rng(6)
    texts = [None, "", "a " * 100, " ".join(f"w{i}" for i in range(100)), " ".join(f"W{i}" for i in range(120)) + " é|",
             " ".join(f"w{i % 80}" for i in range(100)), " ".join(f"w{i % 79}" for i in range(100)), "AbcdefghijAbcdefghij", "x # y"]
    rows = [(i, texts[rng.integers(len(texts))], ["en", "de", None][i % 3]) for i in range(60)] + [(99, "x", "fr")]
    rows += rows[:2]
    labels = {i: (int(rng.integers(2)), int(rng.integers(2))) for i in range(0, 60, 2)}
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, lang string, failed int")
    known = spark.createDataFrame([(i, *both) for i, both in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_interactions.audit_filters(docs, known)
    assert sorted(map(tuple, found.collect())) == brute_filters(rows, labels)
    assert filter_interactions.audit_filters(docs.limit(0), known).collect() == []


def brute_repeats(rows):
    """(doc_id, words, removed words, kept text) by looking up every passage in all documents."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, own in words:
        for s in range(len(own) - 12):
            first[tuple(own[s:s + 13])] = min(i, first.get(tuple(own[s:s + 13]), i))
    out = []
    for i, own in words:
        gone = {s + k for s in range(len(own) - 12) if first[tuple(own[s:s + 13])] < i for k in range(13)}
        out.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return sorted(out)


def test_repeated_passages_equal_looking_up_all(spark):
    """Made-up texts: passages just under, at and over the limit, near copies, one word repeated, case, nulls, a repeated id."""
    rng = np.random.default_rng(7)

    def prose(size, words=3000):
        return [f"w{n}" for n in rng.integers(words, size=size)]

    passages = [prose(size) for size in (12, 13, 14, 20, 60)] + [["same"] * 30]
    texts = [None, "", "one two", "\n ".join(passages[4]).upper(), *(" ".join(p) for p in passages)]
    for _ in range(150):
        parts = [passages[k] for k in rng.integers(len(passages), size=2)]
        texts.append("  ".join(prose(rng.integers(0, 30)) + parts[0] + prose(rng.integers(0, 3)) + parts[1][:rng.integers(10, 40)]))
    base = prose(200)
    for _ in range(60):
        own = base.copy()
        for at in rng.integers(200, size=3):
            own[at] = f"edit{rng.integers(1000)}é"
        texts.append("\t".join(own))
    ids = rng.permutation(len(texts)).tolist()
    rows = list(zip(ids, texts))
    rows += [rows[20], (rows[30][0], texts[31])]
    docs = spark.createDataFrame([(*row, "") for row in rows], "doc_id long, text string, keys string")
    found = repeated_passages.remove_repeats(docs)
    assert sorted(map(tuple, found.collect())) == brute_repeats(rows)
    assert repeated_passages.remove_repeats(docs.limit(0)).collect() == []
