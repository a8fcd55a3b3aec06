"""Mixing, near copies, vector search, piece encoding, toxicity and page texts against plain versions."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from pitchlens.llm import main_text, mixing, neighbours, pieces, simhash, toxicity


def test_schedule_stays_within_a_block_of_each_share():
    quota = mixing.slots_per_frame({"a": 5.0, "b": 3.0, "c": 1.0, "d": 0.001}, 1000)
    assert sum(quota.values()) == 1000 and quota["d"] >= 1
    seen = Counter()
    for source, nth, slot in mixing.frame_schedule(quota):
        assert nth == seen[source]
        seen[source] += 1
        assert all(abs(seen[s] - (slot + 1) * q / 1000) < 1 for s, q in quota.items())


def test_mixing_reads_every_document_and_keeps_shares(spark):
    rows = [(i, "big" if i % 3 else None, "x" * (i % 50), 0) for i in range(600)] + [(600, "big", None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, slot int")
    found = mixing.mix_sources(table, {"big": 1.0, "": 1.0}, block_chars=100, slots=10).collect()
    assert {r["doc_id"] for r in found} == set(range(601))
    assert len({(r["doc_id"], r["pass"]) for r in found}) == len(found)
    blocks = Counter(s for s, _ in {(r["source"], r["slot"]) for r in found})
    assert abs(blocks["big"] - blocks[""]) <= 1
    assert mixing.mix_sources(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(table, {"big": 1.0})


def plain_components(texts):
    prints = []
    for text in texts:
        found = (text or "").encode().lower().split()
        shingles = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return prints, group


def test_near_copies_match_all_pairs(spark):
    random.seed(5)
    texts = [None, "", " \n", "one", "one two", "É È é"]
    for _ in range(12):
        base = [f"w{random.randrange(900)}" for _ in range(250)]
        for copy in range(12):
            words = list(base)
            for _ in range(copy // 3):
                words[random.randrange(250)] = "changed"
            texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(table).collect()}
    prints, group = plain_components(texts)
    assert len(set(group)) < len(set(prints))
    for i in range(len(texts)):
        assert found[i]["fingerprint"] % 2 ** 64 == prints[i]
        assert found[i]["component_id"] == group[i]
    kept = simhash.keep_first(table.union(table))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_thresholds_add_up_for_every_number_of_parts():
    prints = np.random.default_rng(0).integers(-2 ** 63, 2 ** 63 - 1, 50)
    for parts in (2, 3, 4):
        split = simhash.split_bits(10, np.eye(64) * 5, parts)
        assert sorted(b for p in split for b in p) == list(range(64))
        assert (simhash.thresholds(prints, 10 ** 6, np.full(64, 0.5), split).sum(1) == 4 - parts).all()


def test_links_are_the_same_for_every_number_of_parts(spark):
    # Made-up fingerprints: some bits nearly always set, and families that differ in up to five bits.
    random.seed(8)
    seeds = [random.getrandbits(64) | 0xFF0F for _ in range(30)]
    prints = sorted({s ^ sum(1 << b for b in random.sample(range(64), random.randrange(6))) for s in seeds for _ in range(12)})
    signed = [p - 2 ** 64 if p >= 2 ** 63 else p for p in prints]
    want = {(min(a, b), max(a, b)) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % 2 ** 64).bit_count() <= 3}
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    assert want
    for parts in (None, 2, 3, 4):
        assert {tuple(r) for r in simhash.near_links(table, parts=parts).collect()} == want


def test_more_documents_take_fewer_parts_with_unequal_thresholds():
    def fair(n):
        return np.full((64, 64), n / 4) + np.eye(64) * n / 4

    parts = [len(simhash.cheapest_split(n, fair(n))) for n in (0, 10 ** 4, 10 ** 6, 10 ** 8)]
    assert parts == [4, 4, 3, 2]
    prints = np.random.default_rng(0).integers(-2 ** 63, 2 ** 63 - 1, 50)
    chosen = simhash.thresholds(prints, 10 ** 6, np.full(64, 0.5), simhash.cheapest_split(10 ** 6, fair(10 ** 6)))
    assert (np.sort(chosen, 1) == [0, 0, 1]).all()


def test_vector_search_finds_nearly_all(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.normal(size=(1500, 16))
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [None] * 16), (2005, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, table.filter("vec_id % 50 = 0")).toPandas()
    assert set(found["query_id"]) == set(range(0, 1500, 50))
    hits = 0
    for query, near in found.groupby("query_id"):
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort((np.arange(1500), far))[:10]
        hits += len(set(best) & set(near["vec_id"]))
        assert np.allclose(near.sort_values("rank")["score"], far[near.sort_values("rank")["vec_id"]])
    assert hits >= 0.9 * 10 * found["query_id"].nunique()
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0


def test_unigram_pieces_agree_with_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    # A made-up model: a few pieces with scores, and all bytes.
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = pieces.UNIGRAM, True
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=2)
    for value in range(256):
        model.pieces.add(piece=f"<0x{value:02X}>", score=0, type=pieces.BYTE)
    for piece, score in {"▁": -2.1, "a": -3.2, "b": -3.3, "ab": -4.9, "ba": -5.7, "▁ab": -6.1, "aba": -7.4}.items():
        model.pieces.add(piece=piece, score=score, type=pieces.NORMAL)
    data = model.SerializeToString()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=data), pieces.Transducer(data)
    for text in ("ab", "abab aba", "baab  b", "a é b", "", "bbaabbab abbaba\n"):
        ids = np.frombuffer(own.encode(text), np.int32).tolist()
        assert ids == library.encode(text)
        assert own.decode(ids) == text


def test_pieces_agree_with_the_library_and_come_back():
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = pieces.default_model()
    own, library = pieces.Transducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    random.seed(3)
    texts = ["", " ", "  a  b ", "\x00\t\n", "naïve 漢字 😀", "a" * 40, "ananananas banana", "Hello, world!! ... x=1;"]
    texts += ["".join(random.choice("abet noisr,.\n é") for _ in range(200)) for _ in range(100)]
    for text in texts:
        ids = np.frombuffer(own.encode(text), np.int32).tolist()
        assert ids == library.encode(text)
        assert own.decode(ids) == text


def test_network_gradients():
    random_ = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in toxicity.initial_weights().items()}
    x, length, slope = random_.normal(size=(5, 6, toxicity.INPUTS)), np.array([6, 3, 0, 1, 6]), random_.normal(size=5)
    _, kept = toxicity.forward(weights, x, length, keep=True)
    for name, gradient in toxicity.backward(weights, kept, slope).items():
        value = weights[name]
        for i in range(min(value.size, 5)):
            old = value.flat[i]
            value.flat[i] = old + 1e-5
            above = (toxicity.forward(weights, x, length) * slope).sum()
            value.flat[i] = old - 1e-5
            below = (toxicity.forward(weights, x, length) * slope).sum()
            value.flat[i] = old
            assert abs((above - below) / 2e-5 - gradient.flat[i]) < 1e-7


def test_toxicity_on_held_out_texts(spark):
    # Words made up for the test; 'grubfle' and its forms stand for insults.
    random.seed(1)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(700):
        words = random.choices(plain, k=random.choice([5, 60, 300]))
        if i % 5 == 0:
            for _ in range(3):
                words[random.randrange(len(words))] = "grubfle" + random.choice(["", "s", "ing", "r"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows + [(700, None, None), (701, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_documents(table.drop("toxic"), table.filter("doc_id < 500").drop("text"))
    scores = {r[0]: r[1] for r in table.select("doc_id", toxicity.scorer(model)(table["text"])).collect()}
    right = sum((scores[i] >= 0.5) == (i % 5 == 0) for i in range(500, 700))
    assert right >= 190 and scores[700] == scores[701] < 0.5


def test_page_text(spark):
    # Pages made up for the test.
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='ad'>Buy!</div><article><h1>Head &amp; tail</h1><p>First\n  part<br>goes on <b>here.<p>Second "
            "part of {}.</p><div class='comments'><p>I disagree!</p></div></article><footer>&copy; x</footer></body>")
    rows = [(i, f"http://h.example/{i}", page.replace("{}", "text " * i), 1) for i in range(4)]
    rows += [(4, "http://h.example/4", "<body><div><p>Another build of page</p></div>", 1), (5, None, None, 1),
             (6, "x", "", 1), (7, "http://h.example/7", "no markup < at all", 1)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(table).collect()}
    assert found[2] == "Head & tail\n\nFirst part goes on here.\n\nSecond part of text text ."
    assert found[4] == "Another build of page"
    assert found[5] == found[6] == "" and found[7] == "no markup < at all"
