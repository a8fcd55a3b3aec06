"""Exact copies, source divergence and phrases against plain versions, on texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pitchlens.llm import divergence, exact_dedup, phrases

COLUMNS = "doc_id long, text string, lang string, source string, term string, uses int, digest int, phrase int, keep_id int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def corpus(spark, seed=3, many=240):
    """Random texts with copies, odd characters, null fields and columns named like the operators' own."""
    random.seed(seed)
    common = ["the", "The", "of", "née", "İx", "a\x01", "a", "a\x00b", "ß9x", "x-y", "red", "fox"]
    rows = []
    for i in range(many):
        words = [random.choice(common) if random.random() < 0.8 else f"w{random.randrange(500)}" for _ in range(60)]
        text = "".join(w + random.choice([" "] * 12 + ["\t ", "  ", ", ", ".\n", "\x0b", "!"]) for w in words)
        rows.append((text + " big red fox jumps" * (i % 3), random.choice(["en", "en", "de", None]),
                     random.choice(["a", "a", "b", "é", None])))
    rows += [(None, "en", "a"), ("", "en", "only here"), ("...", "xx", "c"), (None, None, None), ("of the " * 30_000, "en", "a")]
    rows += rows[:9]
    return spark.createDataFrame([(i, *r, "x", 1, 2, 3, 4) for i, r in enumerate(rows)], COLUMNS)


def test_one_of_equal_texts_stays_and_the_index_remembers_it(spark):
    texts = ["a b", "ab", "a  b", "a  b", None, "", " \n", "x" * 300_000, "é", "a\xa0b", "AB"]
    rows = spark.createDataFrame([(i, t, "", "", "", 1, 1, 1, 1) for i, t in enumerate(texts)], COLUMNS)
    index = exact_dedup.create_index(spark, "digests_of_test")
    found = {r["doc_id"]: r for r in exact_dedup.deduplicate(rows, index).collect()}
    assert [found[i]["keep_id"] for i in range(len(texts))] == [2, 2, 2, 2, 6, 6, 6, 7, 8, 9, 10]
    assert [i for i in found if found[i]["kept"]] == [found[i]["keep_id"] for i in found if found[i]["kept"]]
    assert found[0]["group_size"] == 4 and found[4]["group_size"] == 3
    assert bytes(found[0]["digest"]) == hashlib.sha256(b"ab").digest()
    # The same delivery again changes nothing; a later one only adds what is new.
    assert {r["doc_id"]: r for r in exact_dedup.deduplicate(rows, index).collect()} == found
    later = spark.createDataFrame([(100, "a b     ", "", "", "", 1, 1, 1, 1), (101, "new", "", "", "", 1, 1, 1, 1)], COLUMNS)
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_dedup.deduplicate(later, index).collect()} == {
        100: (2, False), 101: (101, True)}
    assert spark.table(index).count() == 7
    assert exact_dedup.deduplicate(rows.limit(0), index).count() == 0


def test_an_index_opens_again_from_its_folder(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", "", "", "", 1, 1, 1, 1)], COLUMNS)
    exact_dedup.deduplicate(rows, exact_dedup.create_index(spark, "digests_before", str(tmp_path / "index"), 3)).count()
    again = exact_dedup.create_index(spark, "digests_after", str(tmp_path / "index"), 3)
    assert spark.table(again).first()["keep_id"] == 1


def plain_divergence(rows, least, top):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r["text"] or "").translate(LOWER))
        uses[r["lang"] or "", r["source"] or ""].update(terms)
        documents[r["lang"] or ""].update(set(terms))
    out = []
    for lang, counts in documents.items():
        terms = [t for t, n in counts.items() if n >= least]

        def parts(found, terms=terms):
            total = sum(found[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (found[t] + 5) // total for t in terms}

        own = {s: c for (of, s), c in uses.items() if of == lang}
        p, q = {s: parts(c) for s, c in own.items()}, parts(sum(own.values(), Counter()))
        for s in own:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in terms), o.encode(), o) for o in own if o != s)
            above = sorted((q[t] - p[s][t], t.encode(), t) for t in terms if own[s][t] and p[s][t] > q[t])[:top]
            out += [(lang, s, part, item, -value, i + 1) for part, found in (("pair", pairs), ("term", above))
                    for i, (value, _, item) in enumerate(found)]
    return sorted(out)


def test_divergence_equals_a_plain_version(spark, monkeypatch):
    rows = corpus(spark)
    expected = plain_divergence(rows.collect(), 30, 5)
    assert sorted(map(tuple, divergence.source_divergence(rows, top_terms=5).collect())) == expected
    # Terms spread over many tasks, and counters handed on early.
    monkeypatch.setattr(divergence, "CELLS", 10)
    assert sorted(map(tuple, divergence.source_divergence(rows, top_terms=5).collect())) == expected
    assert divergence.source_divergence(rows.limit(0)).count() == 0


def test_probability_is_exact_beyond_64_bits(spark):
    uses, total, terms = 3_333_333_333_333_333_333, 9_000_000_000_000_000_001, 7
    row = spark.createDataFrame([(uses, total, terms)], "u long, n long, v long")
    found = row.select(divergence._probability(row.u, row.n, row.v)).first()[0]
    assert found == 1 + 10**9 * (uses + 5) // (total + 5 * terms)


def plain_collocations(rows, least, top):
    uses, total = defaultdict(Counter), Counter()
    for r in rows:
        lang = "und" if r["lang"] is None else r["lang"]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r["text"] or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            uses[lang].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, found in uses.items():
        found = {p: n for p, n in found.items() if n >= least}
        inside = {p[i:i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if a >= found[p[i:i + n]]}
        ranked = []
        for p, a in found.items():
            if len(p) > 1 and p not in inside:
                score, cut = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        out += [(lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_phrases_equal_a_plain_version(spark, monkeypatch):
    rows = corpus(spark)
    expected = plain_collocations(rows.collect(), 20, 200)
    assert len(expected) > 100
    assert sorted(map(tuple, phrases.collocations(rows, min_uses=20, top=200).collect())) == expected
    # Small groups: frequent prefixes are dealt out by three words and more.
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 3_000)
    monkeypatch.setattr(phrases, "SAMPLED", 2)
    assert sorted(map(tuple, phrases.collocations(rows, min_uses=20, top=200).collect())) == expected
    assert phrases.collocations(rows.limit(0)).count() == 0


def test_a_prefix_beyond_the_budget_is_dealt_out_further():
    import pyarrow as pa

    marked = b"\xff" * (1 << phrases.MAP_BITS - 3)
    texts = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [b"a b c. a b d e. b c"]})
    batch = next(phrases._suffix_rows(iter([texts]), marked, 1, 5, {"en": {b"a\0b", b"a\0b\0c"}}))
    shared = dict(zip(batch["phrase"].to_pylist(), batch["shared"].to_pylist()))
    assert shared == {b"a\0b\0c": 4, b"b\0c": 2, b"a\0b\0d\0e": 3, b"b\0d\0e": 2, b"d\0e": 2}
