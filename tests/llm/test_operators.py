"""Each corpus operator against a brute-force version, an exact round trip or held-out texts.

All texts are made up for the tests; they hold nulls, empty and repeated rows, ties and clashing columns.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from claimlens.llm import decontamination, exact_dedup, language_id, main_text, pieces, quality, repeats, sampling, simhash, toxicity, url_rules
from claimlens.llm.components import components
from claimlens.llm.url_rules import Rule

SCHEMA = "doc_id long, text string, id string, row_place int"


def _docs(spark, texts, ids=None):
    """Rows with extra columns named like those that the operators make inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def _prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


WORDS = [a + b for a in "bar len mi tor sa ku vel dro".split() for b in "ta ne rik os um al".split()]


def test_exact_copies_are_grouped_whatever_the_digest(spark, tmp_path):
    docs = _docs(spark, ["a b", "a \n b", "a b", None, "", "c", "d", "d"], [4, 2, 2, 7, 6, 5, None, None])
    first_byte = lambda text: F.substring(F.unhex(F.sha2(F.substring(text, 1, 0), 256)), 1, 1)  # equal for every text
    for digest in (exact_dedup.sha256, first_byte):
        rows = exact_dedup.deduplicate(docs, digest=digest).collect()
        assert sorted((r["doc_id"] or 99, r["keep_id"] or 99, r["group_size"]) for r in rows) == [
            (2, 2, 3), (2, 2, 3), (4, 2, 3), (5, 5, 1), (6, 6, 2), (7, 6, 2), (99, 99, 2), (99, 99, 2)
        ]
        assert sum(r["kept"] for r in rows) == 4
    assert exact_dedup.drop_copies(docs).columns == ["doc_id", "text", "id"]
    assert exact_dedup.deduplicate(docs.limit(0)).count() == 0


def test_later_arrivals_meet_earlier_texts(spark, tmp_path):
    state = str(tmp_path / "state")
    exact_dedup.deduplicate(_docs(spark, ["a", "b"], [1, 2]), state_dir=state)
    later = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_dedup.deduplicate(_docs(spark, ["b", "c"], [3, 4]), state_dir=state).collect()}
    assert later == {3: (2, False), 4: (4, True)}


def test_masks_leave_out_any_bits_within_the_distance():
    for distance in (1, 2, 3):
        masks = simhash.covering_masks(distance, bits=12)
        for bits in itertools.combinations(range(12), distance):
            assert any(not any(m >> b & 1 for b in bits) for m in masks)


def _fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [2, 3])
def test_near_copies_match_all_pairs(spark, distance):
    rng = random.Random(distance)
    texts = [None, "", "One", "one ", "two words"]
    for _ in range(12):
        base = _prose(rng, WORDS, 150).split()
        for _ in range(6):
            texts.append(" ".join(base))
            base[rng.randrange(150)] = rng.choice(WORDS)
    got = simhash.near_duplicates(_docs(spark, texts), max_distance=distance).collect()
    fingerprints = [_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:  # labels spread until nothing changes
        for i, j in itertools.combinations(range(len(texts)), 2):
            if (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance:
                root[i] = root[j] = min(root[i], root[j])
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in got} == dict(enumerate(zip(fingerprints, root)))
    assert sum(r["first"] for r in got) == len(set(root))


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (None, 3), (3, 4)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_edited_items_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in WORDS for b in WORDS]
    items = [_prose(rng, words, rng.randint(12, 40)) for _ in range(40)]
    texts, leaks = [None, "", "short"], set()
    for i, item in enumerate(items):
        edited = item.split()
        for _ in range(len(edited) // 5):
            at = rng.randrange(len(edited))
            edited[at : at + 1] = rng.choice([["new"], [], [edited[at], "new"]])
        leaks |= {(len(texts), i), (len(texts) + 1, i)}
        texts += [f"{_prose(rng, words, 50)} {' '.join(edited)} {_prose(rng, words, 50)}", item.upper() + "!", _prose(rng, words, 300)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(_docs(spark, texts), benchmark, items_per_block=25).collect()}
    assert found <= leaks and len(found) >= 0.97 * len(leaks)
    assert {d for d, _ in leaks - found}.isdisjoint({d for d, i in leaks if texts[d].endswith("!")})
    assert decontamination.drop_leaks(_docs(spark, texts), benchmark).count() == len(texts) - len({d for d, _ in found})
    assert decontamination.find_leaks(_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_long_items_are_found_as_surely_as_short_ones():
    rng = random.Random(12)
    vocabulary = [f"{a}{b}" for a in WORDS for b in WORDS]
    items = [_prose(rng, vocabulary, rng.randint(15, 30)) for _ in range(1000)] + [_prose(rng, vocabulary, 600 + i) for i in range(50)]
    copies = [" ".join(rng.choice(vocabulary) if at % 5 == 4 else word for at, word in enumerate(item.split())) for item in items[1000:]]
    index, _ = decontamination.build_index(items)
    found = index.search([decontamination.word_hashes(pa.array(copies))])
    assert sum(1000 + i in [h["item"] for h in held] for i, held in enumerate(found)) >= 49


def test_short_items_and_scripts_without_spaces_are_searched():
    items = ["Who wrote it?", "光合作用是植物利用光能制造养分的过程吗？", "水是什么？", "ประเทศไทยมีกี่จังหวัด", "it", "", "WHO wrote it"]
    texts = ["Tell me: who wrote it, and when", "who wrote", "it", "答：光合作用是植物利用光制造养分的过程。水，是什么", "เขาถามว่าประเทศไทยมีกี่จังหวัดในปีนี้", None, "𠀀 wrote it who"]
    index, which = decontamination.build_index(items)
    found = index.search([decontamination.word_hashes(pa.array(texts))])
    assert [sorted((which[h["item"]], h["edits"]) for h in held) for held in found] == [[(0, 0), (4, 0), (6, 0)], [], [(4, 0)], [(1, 2), (2, 0)], [(3, 0)], [], [(4, 0)]]
    only_short, _ = decontamination.build_index(["水"])
    assert [len(held) for held in only_short.search([decontamination.word_hashes(pa.array(["", "a水b", "a"]))])] == [0, 1, 0]


def test_smallest_hashes_are_found_without_sorting_a_value_in_one_task(spark):
    rng = random.Random(19)
    rows = [(rng.choice("aaaaab"), rng.randint(-(10**6), 10**6)) for _ in range(5000)] + [("c", 1)]
    last = sampling._last_hashes(spark.createDataFrame(rows, "v string, h long"), 1500)
    assert {r["v"]: r["h"] for r in last.collect()} == {v: sorted(h for w, h in rows if w == v)[:1500][-1] for v in "abc"}
    first_exchange = re.findall(r"hashpartitioning\((.*?), \d+\)", last._jdf.queryExecution().executedPlan().toString())[-1]
    assert "part#" in first_exchange


def test_languages_are_told_apart_and_noise_is_rejected(spark):
    rng = random.Random(5)
    other = [w[::-1] + "ø" for w in WORDS]
    texts = [_prose(rng, words, rng.randint(5, 60)) for words in (WORDS, other) for _ in range(150)]
    rows = [(i, t, "one" if i < 150 else "two") for i, t in enumerate(texts)] + [(None, "x", "one"), (900, None, "two"), (901, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    tried = [_prose(rng, WORDS, 30), _prose(rng, other, 30), "щжфы " * 40, "123 !?", "", None]
    got = spark.createDataFrame(list(enumerate(tried)), "n int, text string").select("n", language_id.identify(model, F.col("text")).alias("r")).orderBy("n")
    got = [r["r"] for r in got.collect()]
    assert [r["lang"] for r in got[:2]] == ["one", "two"] and [r["lang"] for r in got[3:]] == ["und"] * 3
    assert [r["rejected"] for r in got] == [False, False, True, True, True, True]
    nothing = language_id.fit(docs.limit(0))
    assert docs.limit(1).select(language_id.identify(nothing, F.col("text")).alias("r")).first()["r"]["lang"] == "und"


def test_ngram_probabilities_sum_to_one():
    keys, counts = np.unique(language_id.letter_grams(pa.array(["abab cab", "bca"]), 3)[0], return_counts=True)
    model = language_id.build_model(["x"], [(keys, counts)], 3)
    context = int(keys[3]) >> language_id.BITS << language_id.BITS
    total = np.exp(model.log_probabilities(np.arange(context, context + (1 << language_id.BITS)))).sum()
    assert total == pytest.approx(1, abs=1e-3)


def test_pieces_match_the_library_and_decode_to_the_text(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with vocabularies")
    vocabulary = pieces.load_vocabulary()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    rng = random.Random(6)
    texts = ["", " ", "  two  spaces ", "line\n\n\tend\n", "naïve 😀 日本語", "<s>", *(_prose(rng, [*WORDS, "The", "nation's", "42"], 40) for _ in range(30)), None]
    rows = _docs(spark, texts).select("doc_id", "text", pieces.encode(vocabulary, F.col("text")).alias("r"))
    rows = rows.select("doc_id", "text", F.col("r.piece_ids").alias("ids"), "r.decoded").orderBy("doc_id").collect()
    assert [r["ids"] for r in rows[:-1]] == library.encode(texts[:-1]) and rows[-1]["ids"] is None
    assert [r["decoded"] for r in rows] == texts


def test_words_that_share_a_hash_keep_their_own_pieces():
    """Thue-Morse words clash under any polynomial hash modulo a power of two."""
    swapped = str.maketrans("ab", "ba")
    word = "a"
    while len(word) < 2048:
        word += word.translate(swapped)
    vocabulary = pieces.Vocabulary({"a": 1, "b": 2, "▁": 3}, dict.fromkeys("ab▁", 0.0), merges=False)
    texts = [word, word.translate(swapped), word]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [[3, *(" ab".index(c) for c in t)] for t in texts]


def test_very_long_texts_are_encoded_in_parts(monkeypatch):
    monkeypatch.setattr(pieces, "_SLICE", 4)
    vocabulary = pieces.Vocabulary({"a": 1, "b": 2, "▁": 3, "▁▁": 4, "▁a": 5}, {"a": -1, "b": -1, "▁": -1, "▁▁": -1, "▁a": -1}, merges=False)
    rng = random.Random(2)
    for text in ["".join(rng.choice("ab  \n") for _ in range(40)) for _ in range(200)]:
        assert vocabulary.encode_slice(pa.array([text])) == vocabulary.encode(pa.array([text]))


def test_unigram_pieces_have_the_best_score():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "▁a": -2.2, "ab": -2.1, "ba": -3.3, "▁ab": -4.4, "bab": -3.0}
    vocabulary = pieces.Vocabulary({p: i + 1 for i, p in enumerate(scores)}, scores, merges=False)
    words = {"▁" + "".join(w) for n in range(6) for w in itertools.product("ab", repeat=n)}
    names = {i: p for p, i in vocabulary.ids.items()}

    def best(word):
        return max((scores[word[:n]] + best(word[n:]) for n in range(1, len(word) + 1) if word[:n] in scores), default=-np.inf) if word else 0.0

    for word, ids in vocabulary.encode_words(words).items():
        assert "".join(names[i] for i in ids) == word and sum(scores[names[i]] for i in ids) == pytest.approx(best(word))


def test_url_rules_match_plain_comparison(spark):
    rules = [Rule("com", "/", "allow"), Rule("b.com", "/en/", "block"), Rule("www.b.com", "/en/", "allow"), Rule("a" * 70 + ".net", "/x", "block")]
    hosts = ["b.com", "WWW.b.com", "x.www.b.com", "bb.com", "com", "a.org", "a" * 70 + ".net", "m." + "a" * 70 + ".net"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1?q=/x", "/en", "?/en/", "/x.b.com/en/")] + [None, "", "b.com/en/"]
    docs = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_rules.judge(F.col("url"), rules).alias("r"))
    for url, found in docs.collect():
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path, host = re.split("[?#]", rest[len(host) :], maxsplit=1)[0], host.lower()
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert tuple(found) == (host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"), url


def test_toxic_words_are_found_from_document_labels(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        sentences = [_prose(rng, WORDS, 8) for _ in range(5)]
        if toxic := i % 4 == 0:
            sentences[rng.randrange(5)] += " " + rng.choice(["vilexx", "foulyy"])
        rows.append((i, ". ".join(sentences), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic").where("doc_id < 400"), docs.select("doc_id", "toxic"))
    scored = docs.where("doc_id >= 400").select("toxic", toxicity.toxicity(model, F.col("text")).alias("r")).collect()
    assert np.mean([(r["r"]["score"] >= 0.5) == r["toxic"] for r in scored]) > 0.97
    assert all(re.search("vilexx|foulyy", s["sentence"]) for r in scored if r["toxic"] for s in r["r"]["sentences"])
    assert model.score(pa.array(["", None], pa.string()))[0].tolist() == [0.0, 0.0]


def test_interactions_are_learned_and_summed_in_linear_time():
    rng = np.random.default_rng(9)
    machine = quality.FactorisationMachine(rng.normal(size=(quality.BUCKETS, 4)).astype(np.float32), 0.5)
    numbers, values, bounds = quality.features(pa.array(["One two, two.\nThree", "", None], pa.string()))
    row, x = machine.table[numbers[: bounds[1]]].astype(float), values[: bounds[1]]
    pairs = sum(row[i, 1:] @ row[j, 1:] * x[i] * x[j] for i, j in itertools.combinations(range(len(x)), 2))
    assert machine.logits(numbers, values, bounds)[0][0] == pytest.approx(0.5 + row[:, 0] @ x + pairs, rel=1e-4)

    words = random.Random(9)
    texts = [_prose(words, WORDS, 40) for _ in range(300)]
    labels = np.arange(300) % 2
    texts = [t if good else t.upper().replace(" ", "!! ") for t, good in zip(texts, labels)]
    model = quality.train(texts[:200], labels[:200], np.ones(200))
    logits = model.logits(*quality.features(pa.array(texts[200:])))[0]
    assert ((logits > 0) == labels[200:]).mean() > 0.97


def test_article_is_cut_out_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href=x>Menu</a></ul></nav>
      <div class="cookie-notice">We use cookies</div><article><header><h1>Head &amp; line</h1></header><p><b>First<br>part <p>Short.</p>
      <div class="ad">Buy</div><script>var t = "</p>";</script><p>Last   one</p></article><section id="comments"><p>Nice read, thanks for it</p></section>
      <form>Sign up</form><footer>&copy; Site</footer></body></ht"""
    assert main_text.main_text(page) == "Head & line\nFirst part\nShort.\nLast one"
    assert main_text.main_text(None) == main_text.main_text("<nav>x</nav>") == ""
    assert main_text.main_text("<p>Plain words without any article element around them</p>").startswith("Plain")


@pytest.mark.parametrize("frame", ["<form action=x>{}</form>", "<div class=has-sidebar>{}</div>", "<div class=comments-open><div id=no-search>{}</div></div>"])
def test_names_and_forms_around_the_whole_page_drop_nothing(frame):
    story = [_prose(random.Random(13 + i), WORDS, n) for i, n in enumerate((60, 40, 5, 35))]
    page = "<body><nav><a href=x>Home</a></nav>" + frame.format("".join(f"<p>{p}</p>" for p in story) + "<div class=newsletter>Get our letter</div>")
    assert main_text.main_text(page) == "\n".join(story)


@pytest.mark.parametrize(
    "start",
    [
        "<head><title>T</title><meta charset=utf-8>",
        "<title>T</title>",
        "<head><title>T</title></head><body><button>Menu",
        "<body><div><select><option>One<option>Two</div>",
        "<body><div><object data=x><canvas></div>",
        "<head><noscript><body>",
    ],
)
def test_unclosed_silent_elements_end_where_their_surroundings_do(start):
    story = [_prose(random.Random(17 + i), WORDS, 40) for i in range(3)]
    page = start + "".join(f"<p>{p} <math><mi>x</mi></math><svg><text>Logo</text></svg>" for p in story)
    assert main_text.main_text(page) == "\n".join(f"{p} x" for p in story)


def test_cheapest_cut_matches_trying_every_labelling():
    rng = random.Random(10)
    for _ in range(300):
        gains, open_, parents = [], [0], []
        for number in range(1, rng.randint(2, 10)):  # blocks of nested elements, some of which end on the way
            if rng.random() < 0.4:
                open_.append(number)
            del open_[rng.randint(1, len(open_)) :]
            gains.append(rng.uniform(-2, 2))
            parents.append(open_[-1])

        def cost(labels):
            near = [(i - 1, i, main_text.NEIGHBOURS) for i in range(1, len(gains))]
            for i, parent in enumerate(parents):
                near += [(j, i, main_text.SIBLINGS) for j in range(i - 1, -1, -1) if parents[j] == parent][:1]
            return sum(c for i, j, c in near if labels[i] != labels[j]) + sum(abs(g) for g, label in zip(gains, labels) if (g > 0) != label)

        assert cost(main_text.minimum_cut(gains, parents)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=len(gains)))))


STORY = " ".join(["Some words that the article says before it comes to its point."] * 4)


@pytest.mark.parametrize(
    ("inside", "kept"),
    [
        ("<ul>" + "".join(f"<li><a href=x>Source {i}</a></li>" for i in range(10)) + "</ul>", [f"Source {i}" for i in range(10)]),
        ("<div><p><a href=x>One whole linked line</a></p></div>", ["One whole linked line"]),
        ("<h2 id=search-methods>Search methods compared</h2>", ["Search methods compared"]),
        ("<section id=related-work><h2>Related work</h2><p>Others did it.</p></section>", ["Related work", "Others did it."]),
        ("<p class=notice>Mind the gap.</p>", ["Mind the gap."]),
        ("<div class=related-links><ul><li><a href=x>Read on</a></li></ul></div>", []),
        ("<div class='share social'>Tell your friends</div>", []),
        ("<form>Your name <input></form>", []),
    ],
)
def test_only_whole_containers_are_dropped_from_an_article(inside, kept):
    page = f"<body><nav>Home</nav><article><h1>Title</h1><p>{STORY}</p>{inside}<p>End.</p></article><footer>Us</footer>"
    assert main_text.main_text(page) == "\n".join(["Title", STORY, *kept, "End."])


def test_comments_go_however_long_they_are():
    long = "<p>" + STORY * 5 + "</p>"
    for comments in (f"<div class=comments>{long}{long}</div>", f"<section id=disqus-thread class=discussion><article class=comment>{long}</article><article>{long}</article></section>"):
        assert main_text.main_text(f"<article><h1>Title</h1><p>Short.</p>{comments}</article>") == "Title\nShort."
        assert main_text.main_text(f"<article><h1>Title</h1><p>Short.</p></article>{comments}") == "Title\nShort."
    assert main_text.main_text(f"<div class=comment-page><article><h1>Title</h1>{long}</article></div>") == f"Title\n{STORY * 5}"


def test_short_lines_without_an_article_are_kept():
    lines = [f"Line {i}" for i in range(12)]
    page = "<div><a href=x>Home</a></div><h1>Poem</h1>" + "".join(f"<p>{line}</p>" for line in lines)
    assert main_text.main_text(page) == "\n".join(["Poem", *lines])


def test_large_tables_take_linear_time():
    page = "<article><table>" + "<tr><td>a</td><td>b</td></tr>" * 50_000 + "</table></article>"
    started = time.monotonic()
    assert main_text.main_text(page).count("\n") == 99_999
    assert time.monotonic() - started < 30


def test_main_text_of_a_table_of_pages(spark):
    page = f"<nav>x</nav><article><p>{STORY}</p></article>"
    rows = spark.createDataFrame([(1, page), (1, page), (2, None), (3, ""), (4, "<nav>x</nav>")], "id int, html string")
    assert sorted(tuple(r) for r in rows.select("id", main_text.extract(F.col("html"))).collect()) == [(1, STORY), (1, STORY), (2, ""), (3, ""), (4, "")]
    assert rows.limit(0).select(main_text.extract(F.col("html"))).count() == 0


def test_repeated_bytes_go_where_a_smaller_key_has_them(spark):
    rng = random.Random(11)
    shared = [_prose(rng, WORDS, 20) + "é" for _ in range(4)]
    texts = [None, "", "x" * 49, "x" * 130, "x" * 90] + [f"{_prose(rng, WORDS, 15)} {rng.choice(shared)} {_prose(rng, WORDS, 9)} {rng.choice(shared)}" for _ in range(25)]
    ids = [*range(len(texts) - 2), 7, None]
    order = [10**9 if i is None else i for i in ids]
    data, first = [(t or "").encode() for t in texts], {}
    for key, text in zip(order, data):
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(key, first.get(text[i : i + 50], key))
    want = []
    for key, text in zip(order, data):
        gone = [any(first[text[i : i + 50]] < key for i in range(max(0, at - 49), min(at, len(text) - 50) + 1)) for at in range(len(text))]
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want.append((key, len(text), sum(gone), sum(k for k, _ in itertools.groupby(gone)), hashlib.sha256(kept).hexdigest()))
    for common in (250_000, 3):  # with 3, nearly every leader of a copied passage is a common one
        found = repeats.remove_repeats(_docs(spark, texts, ids), common=common)
        assert sorted((10**9 if r[0] is None else r[0], *r[1:]) for r in found.collect()) == sorted(want)
    assert repeats.remove_repeats(_docs(spark, texts).limit(0)).count() == 0
