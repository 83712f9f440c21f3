"""The corpus operators on small made-up rows: brute force, round trips and held-out accuracy."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from voltide.llm import byte_pairs, decontaminate, language_score, page_text, personal_data, pivot_search, quality, similarity_join, token_files, toxicity
from voltide.llm.components import components
from voltide.llm.shingles import word_hashes
from voltide.llm.staging import staged, tokenizer_file

WORDS = "river stone cloud paper garden window silver engine music letter forest bridge candle market winter summer table story light ocean".split()
# Odd rows: null, empty, blank, repeated, tied, without spaces, and long.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "same text here today"), (4, "same text here today"), (5, "same text here today"), (6, "x" * 5_000), (7, "é中   <|endoftext|>  ''s 12,5 " * 300), (None, "no id")]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 0, "a", 1.0) for i, t in ODD], "doc_id long, text string, ids int, keys string, score double")


@pytest.fixture(scope="module")
def spec():
    return tokenizer_file("byte_bpe_50k.json")


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_byte_pairs_equal_the_library(odd, spec):
    library = Tokenizer.from_str(spec)
    found = byte_pairs.encode_and_decode(odd, spec).collect()
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in ODD]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab e't \n.1é中\x1c ") for _ in range(rng.randrange(30))) for _ in range(2_000)]
    _, pieces = byte_pairs.load(spec)
    assert [np.frombuffer(x, "<u4").tolist() for x in pieces.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_codes_are_prefix_free_and_decode(spark, odd, spec, workdir):
    rng = np.random.default_rng(0)
    for n in (1, 2, 300):
        lengths = token_files.code_lengths(2 ** rng.integers(0, 40, n))
        assert lengths.max() <= token_files.LIMIT and (2.0**-lengths).sum() <= 1
        book = token_files.Codebook(np.arange(n), lengths)
        blocks = [rng.integers(0, n, size) for size in (0, 1, 512, 513, 2_000)]
        packed = [book.pack(b) for b in blocks]
        assert (book.unpack([p for p, _ in packed], [m.tolist() for _, m in packed], [len(b) for b in blocks]) == np.concatenate(blocks)).all()
    library, start = Tokenizer.from_str(spec), 0
    token_files.write_tokens(staged(token_files.encode(odd.where("doc_id is not null"), spec, 2), "t"), f"{workdir}/tokens")
    found = token_files.read_tokens(spark, f"{workdir}/tokens").orderBy("start").collect()
    for row, (i, text) in zip(found, ODD[:-1], strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (52, 51), (60, 60)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 51: 50, 52: 50}


def test_similarity_join_equals_brute_force(spark, odd):
    rng, docs = random.Random(2), []
    for _ in range(40):
        words = prose(rng, rng.randrange(4, 250)).split()
        for _ in range(4):
            docs.append(" ".join(w if rng.random() > 0.015 else "other" for w in words))
    shingles = lambda t: {tuple(t.split()[i : i + 4]) for i in range(max(1, len(t.split()) - 3))}
    sets, group = [shingles(t) for t in docs], list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicates(table, 4, 85).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(docs)
    rows = similarity_join.near_duplicates(odd, 4, 85).where("doc_id <= 5").collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (5, 1, 4)]


def test_leaks_tolerate_substitutions(spark, odd):
    rng = random.Random(3)
    item = [f"{a}{b}" for a, b in zip(prose(rng, 20).split(), prose(rng, 20).split())]
    changed = [w if i not in (4, 11) else "changed" for i, w in enumerate(item)]
    broken = [w if i % 3 else "changed" for i, w in enumerate(item)]
    docs = [(1, prose(rng, 50) + " " + " ".join(changed).upper() + "! " + prose(rng, 9)), (2, " ".join(broken)), (3, " ".join(item[:6]) + " " + prose(rng, 40)), (4, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (None, "no id")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.leaks(table, benchmark).collect()] == [(1, 7)]
    assert decontaminate.without_leaks(odd, benchmark).count() == len(ODD)
    assert decontaminate.leaks(table.limit(0), benchmark.limit(0)).isEmpty()


def test_every_admissible_substitution_is_found(spark):
    # Items of one to twelve invented words, each with every set of words that may be replaced.
    docs, items, expected = [], [], set()
    for size in range(1, 13):
        item = [f"w{size}x{i}" for i in range(size)]
        items.append((size, " ".join(item)))
        most = size * 20 // 100 if size >= 6 else 0
        for gone in (g for n in range(most + 1) for g in itertools.combinations(range(size), n)):
            expected.add((len(docs), size))
            docs.append((len(docs), " ".join("changed" if i in gone else w for i, w in enumerate(item))))
    docs.append((len(docs), "w5x0 w5x1 w5x2 w5x3 changed"))
    found = decontaminate.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def labelled(spark, make, column):
    rng = random.Random(4)
    rows = [(i, make(rng, i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    return spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], f"doc_id long, {column} int")


def accuracy(scored, labels, column):
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    return sum(r.predicted == r[column] for r in rows) / len(rows)


def test_toxicity_on_held_out_rows(spark, odd):
    # "grumblesnark" and "vexoplague" stand for insults of an invented language.
    insult = lambda rng: rng.choice(["grumblesnark", "grumblesnarken", "vexoplague"])
    docs, labels = labelled(spark, lambda rng, bad: prose(rng, 40) + (f" {insult(rng)}! " if bad else " ") + prose(rng, 40), "toxic")
    assert accuracy(toxicity.score(docs, labels), labels, "toxic") > 0.97
    assert toxicity.score(odd, labels.limit(0)).where("score between 0 and 1").count() == len(ODD)


def test_toxicity_learns_from_labels_with_errors(spark):
    # "grumblesnark" and "vexoplague" stand for insults; every tenth label is wrong on purpose.
    insult = lambda rng: rng.choice(["grumblesnark", "vexoplague"])
    docs, labels = labelled(spark, lambda rng, bad: prose(rng, 40) + (f" {insult(rng)} " if bad else " ") + prose(rng, 40), "toxic")
    noisy = labels.selectExpr("doc_id", "if(pmod(hash(doc_id), 10) = 0, 1 - toxic, toxic) AS toxic")
    assert accuracy(toxicity.score(docs, noisy), labels, "toxic") > 0.97


def test_quality_on_held_out_rows(spark, odd):
    docs, labels = labelled(spark, lambda rng, good: prose(rng, 60) + "." if good else " | ".join(prose(rng, 60).split()), "quality")
    assert accuracy(quality.score(docs, labels), labels, "quality") > 0.97
    assert quality.score(odd, labels.limit(0)).where("score between 0 and 1").count() == len(ODD)


def test_personal_data(spark, odd):
    # Invented addresses, numbers and a made-up token.
    text = "Write to ann.b@mail.example.com or +1 (555) 010-7788, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, token = \"9f8e7d6c5b4a39281706f5e4d3c2b1a0\""
    table = spark.createDataFrame([(1, text), (2, None), (3, "nothing")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(table).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1].fixed] == [("email", "ann.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-7788")]
    assert [s.kind for s in found[1].added] == ["secret"] and not found[2].fixed and not found[3].added
    masked = personal_data.redacted(table).where("doc_id = 1").first().text
    assert masked.startswith("Write to [EMAIL] or [PHONE], host [IP] not") and "9f8e" not in masked
    assert personal_data.redacted(odd).count() == len(ODD)


def test_stages_decide_on_rows_with_null_and_shared_ids(spark, workdir):
    # Invented texts and addresses; "grumblesnark" stands for an insult.
    rng = random.Random(8)
    docs, labels = labelled(spark, lambda rng, bad: prose(rng, 40) + (" grumblesnark! " if bad else " ") + prose(rng, 40), "toxic")
    labels.write.parquet(f"{workdir}/ids/labels.parquet")
    passage = " ".join(f"{w}{i}" for i, w in enumerate(prose(rng, 20).split()))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{workdir}/ids/benchmark.parquet")
    clean = [prose(rng, 60) for _ in range(3)]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    kept = lambda stage, rows: sorted(r.text for r in stage(spark, table(rows), f"{workdir}/ids").collect())

    bad = clean[0] + " grumblesnark! " + clean[1]
    scored = corpus_pipeline.drop_toxic(spark, docs.union(table([(None, bad), (9_000, bad), (9_000, clean[2])])), f"{workdir}/ids")
    assert [r.text for r in scored.where("doc_id is null or doc_id = 9000").collect()] == [clean[2]]
    assert kept(corpus_pipeline.drop_near_copies, [(None, clean[0]), (None, clean[0]), (5, clean[1]), (5, clean[1]), (5, clean[2])]) == sorted(clean)
    assert kept(corpus_pipeline.drop_benchmark_leaks, [(None, passage), (5, passage), (5, clean[0])]) == [clean[0]]
    assert kept(corpus_pipeline.mask_personal_data, [(None, "to a@b.example now"), (5, "write to c@d.example"), (5, clean[0])]) == sorted(["to [EMAIL] now", "write to [EMAIL]", clean[0]])


def test_page_text(spark):
    line = "A long sentence of the article with many words in it, so that it reads like prose."
    menu, foot = "<nav><ul><li><a href=x>Home</a></ul></nav>", "<footer>&copy; Site</footer>"
    pages = [(i, "u", f'{menu}<script>var t="</p>"</script><article><h1>Title {i}</h1><p>{line}<br>R&amp;D  <b>x</b>y<p>{line}</article>{foot}') for i in range(40)]
    pages += [(90, "u", None), (91, None, ""), (92, "u", f"{menu}<main><p>{line}</p><div class=comments><p>{line}</p></div></main>{foot}"), (93, "u", "<p" * 2_000)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == f"Title 3\n\n{line} R&D xy\n\n{line}"
    assert (found[90], found[91], found[92]) == ("", "", line) and len(found) == 44


def test_only_attributes_that_hide_an_element_drop_its_text():
    shown = ['class="overflow-hidden"', 'style="overflow:hidden"', 'data-title="The hidden valley"', "class=hidden-xs", 'title="display:none"', "aria-hidden=false", 'style="display:none; display:block"', "data-hidden"]
    unseen = ["hidden", 'class="a" HIDDEN=""', "aria-hidden='true'", 'style="color:red; display : none"', "style=visibility:hidden", 'style="display:none!important"']
    texts = lambda attributes: list(page_text.Page(f"<div {attributes}><p>Some text.</p></div><p>More.</p>").texts.values())
    assert [a for a in shown if texts(a) != ["Some text.", "More."]] == []
    assert [a for a in unseen if texts(a) != ["More."]] == []


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(0, 0.3, (400, 8))
    data[50:120] = data[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(400, None), (420, [float("nan")] * 8), (440, [None] * 8), (460, [])]
    found = pivot_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole, expected = np.floor(64 * data).astype(int), []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:20]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected
    assert pivot_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<double>")).isEmpty()


def test_pseudo_likelihood_prefers_the_order_of_the_corpus(spark, odd):
    # Each word of the made-up corpus is followed by the next of a fixed ring.
    ring = lambda at, n: " ".join(WORDS[(at + i) % len(WORDS)] for i in range(n))
    shuffled = ring(0, 60).split()
    random.Random(6).shuffle(shuffled)
    rows = [(i, ring(i, 400)) for i in range(300)] + [(900, ring(3, 60)), (901, " ".join(shuffled))]
    found = {r.doc_id: r for r in language_score.pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[900].mean_log_prob > found[901].mean_log_prob + 0.5 and found[900].n_tokens == 60
    assert language_score.pseudo_likelihood(odd).where("doc_id <= 3 and log_prob = 0 and mean_log_prob is null").count() == 3


def test_rare_words_score_by_their_own_count(spark, monkeypatch):
    # An invented word that shares the bucket of a frequent one.
    monkeypatch.setattr(language_score, "COMMON", 25)  # the words of the ring are common, the invented one is not
    names = [f"zq{i}" for i in range(100_000)]
    buckets = word_hashes([" ".join(["river", *names])])[0] % np.uint64(language_score.BUCKETS)
    rare = names[int(np.flatnonzero(buckets[1:] == buckets[0])[0])]
    rows = [(i, " ".join(WORDS * 5)) for i in range(40)] + [(900, "stone cloud river paper garden"), (901, f"stone cloud {rare} paper garden")]
    found = {r.doc_id: r.log_prob for r in language_score.pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[900] - found[901] == pytest.approx(np.log(40 * 5 + 1), abs=1e-3)


def test_training_predicts_every_word():
    texts = [np.arange(n, dtype=np.uint16).tobytes() for n in (1, 50, 333)]
    network = language_score.WindowNetwork(np.ones(language_score.BUCKETS))
    assert sum(network.train(iter([texts]), turn) for turn in range(language_score.ROUNDS)) == 384
