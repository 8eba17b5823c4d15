"""The parts of the corpus operators that need no cluster, against brute force and round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicflow.llm import common, jaccard, token_files, tokens, warc
from civicflow.llm.html_text import main_text
from civicflow.llm.packing import plan_sequences
from civicflow.llm.quality import fit, pool, WordRows
from civicflow.llm.sharding import difference
from civicflow.llm.similar_vectors import search_block

# Made-up texts with marks, cases and characters that tokenizers treat in special ways.
ODD_TEXTS = ["Don't Word's it'S a<|endoftext|>b <|EndOfText|>. x\x1cy\x85z w é, Å! ΑΣ, 12,3. a1. --- ,.a İx, ﬁ. Éa,",
             "", "   ", "one", "q≠  k 's. x's. a.́b »,"]


def test_pieces_have_the_ids_of_the_whole_text():
    path = tokens.default_tokenizer()
    whole = Tokenizer.from_file(path)
    for text in ODD_TEXTS:
        ids = np.frombuffer(tokens.encode(text, path), dtype="<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids


def test_random_pieces_have_the_ids_of_the_whole_text(monkeypatch):
    """Made-up strings of letters whose lower case is longer, combining marks, punctuation and spaces."""
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 300)
    path, chance = tokens.default_tokenizer(), random.Random(6)
    whole = Tokenizer.from_file(path)
    texts = ["BELED\u0130YES\u0130, TAR\u0130H\u0130: \u0130."]
    texts += ["".join(chance.choices("aZ\u0130\u0131\u00c9\u00df\u03a3\ufb01\u0301\u03077,.:;!?'-#() ", k=chance.randint(1, 30))) for _ in range(3000)]
    for text, ids in zip(texts, whole.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(tokens.encode(text, path), dtype="<u4").tolist() == ids.ids, text


@pytest.mark.parametrize(("count", "vocabulary"), [(0, 3), (1, 1), (511, 2), (512, 40), (5000, 40_000)])
def test_huffman_codes_round_trip(count, vocabulary):
    ids = np.minimum(np.random.default_rng(count).pareto(0.7, count) * 3, vocabulary - 1).astype(np.uint32)
    lengths = token_files.code_lengths(np.bincount(ids, minlength=vocabulary))
    assert lengths.max(initial=0) <= token_files.MAX_BITS
    checkpoints, bits = token_files.encode_ids(ids, lengths, token_files.canonical_codes(lengths))
    assert token_files.decode_ids(count, checkpoints, bits, lengths).tolist() == ids.tolist()


def test_length_limit_holds_for_steep_counts():
    lengths = token_files.code_lengths(np.array([2**n for n in range(40)]), max_bits=8)
    assert lengths.max() == 8
    assert sum(0.5 ** int(n) for n in lengths) <= 1


@pytest.mark.parametrize("count", [1, 3, 500])
def test_archive_round_trip(count):
    records = [warc.record(str(n), "http://a.example/ b", f"<p>{n} é</p>".encode() * n, None, "2025-01-01T00:00:00Z") for n in range(count)]
    found = list(warc.read_records(b"".join(warc.compress(records))))
    assert [fields["warc-record-id"] for fields, _ in found] == [f"<urn:page:{n}>" for n in range(count)]
    assert [block.partition(b"\r\n\r\n")[2] for _, block in found] == [f"<p>{n} é</p>".encode() * n for n in range(count)]


def test_plan_places_every_piece_once():
    chance = random.Random(3)
    lengths = {chance.randint(1, 45): chance.randint(1, 40) for _ in range(60)}
    plan, placed = plan_sequences(lengths, 100), dict.fromkeys(lengths, 0)
    for taken, times in plan:
        assert sum(taken) <= 100
        for length in taken:
            placed[length] += times
    assert placed == lengths
    total = sum(length * count for length, count in lengths.items())
    assert sum(times for _, times in plan) <= 1.02 * total / 100 + 1


def test_differencing_balances_and_keeps_totals():
    sizes = np.random.default_rng(5).integers(1, 1000, 300)
    totals = np.zeros((300, 4), dtype=np.int64)
    totals[:, 0] = sizes
    moves, final = difference(totals)
    by_shard = np.bincount(moves[:, 0], sizes, 4)
    assert sorted(by_shard) == sorted(final) and np.ptp(by_shard) <= 2


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_part_keys_and_sketches_lose_no_link(percent):
    chance, links = random.Random(7), 0
    for size in (5, 6, 8, 12, 20, 60, 400, 3000):
        words = [str(chance.random()) for _ in range(size)]
        one = jaccard.ngram_set(" ".join(words), 4)
        for _ in range(60):
            other = words[: size - chance.randint(0, size // 8 + 1)]
            for _ in range(chance.randint(0, max(1, size // 40))):
                other[chance.randrange(len(other))] = str(chance.random())
            other = jaccard.ngram_set(" ".join(other), 4)
            overlap = len(np.intersect1d(one, other))
            link = 100 * overlap >= percent * (len(one) + len(other) - overlap)
            assert jaccard.linked([one], [other], percent)[0, 0] == link
            if link and len(one) + len(other) > 2 * overlap:
                links += 1
                assert len(np.intersect1d(jaccard.part_keys(one, percent), jaccard.part_keys(other, percent)))
                both = jaccard.may_link([jaccard.sketch(one), jaccard.sketch(other)], np.array([len(one), len(other)]), percent)
                assert both.all()
    assert links > 50


def test_sketches_tell_unlike_sets_apart():
    sets = [jaccard.ngram_set(" ".join(f"{at}-{word}" for word in range(200)), 4) for at in range(9)]
    assert not jaccard.may_link([*map(jaccard.sketch, sets)], np.array([*map(len, sets)]), 80).any()


def test_search_equals_brute_force():
    chance = np.random.default_rng(2)
    vectors, ids = np.floor(chance.normal(0, 20, (700, 24))), chance.permutation(700)
    vectors[5] = vectors[9]
    found = search_block(ids[:30], vectors[:30], ids, vectors, 7)
    for row in range(30):
        scores = vectors @ vectors[row]
        scores[row] = -np.inf
        best = np.lexsort((ids, -scores))[:7]
        assert found[1][row * 7: row * 7 + 7].tolist() == ids[best].tolist()


def test_main_text_leaves_out_what_surrounds_an_article():
    html = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
    <nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies &amp; more</div>
    <article><h1>Head</h1><p>The first part of the story is told here, and it is long enough to be sure of it.<p>Short <b>o</b>ne &lt;3
    <div class="ad">Buy this</div><p>And the last part of the story is as long as the first, so that it is sure too.</p>
    <section class="comments"><p>I think that this is the best story that I have read in all of my life so far.</p></section></article>
    <form><input><label>Name</label></form><footer>&copy; 2025</footer><script>var t="</p>";</script></body></html>"""
    assert main_text(html) == ("Head The first part of the story is told here, and it is long enough to be sure of it. Short one <3 "
                               "And the last part of the story is as long as the first, so that it is sure too.")
    assert main_text(None) == main_text("") == main_text("<script>x") == ""


STORY = "The first part of the story is told here, and it is long enough to be sure of it."


@pytest.mark.parametrize(("before", "after"), [
    ('<html class="no-cookies js"><body class="has-sidebar">', ""), ('<div class="comments-open">', "</div>"), ("<form action=x>", "</form>"),
    ('<div id="page" class="layout has-sidebar with-banner">', "</div>"), ('<div class="widget">', "</div>")])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_an_article_is_kept_whatever_surrounds_it(before, after, tag):
    if tag == "div" and "widget" in before:
        return  # nothing tells a marked element without an article from an advert
    sidebar = '<div class="sidebar"><p>Here are some of the other things that we have to say, and they are not of this story.</p></div>'
    html = f'{before}<nav><a href=x>Home</a></nav><{tag}><p>{STORY}</p></{tag}>{sidebar if "widget" not in before else ""}{after}'
    assert main_text(html) == STORY


def test_a_list_of_sources_stays_in_its_article():
    links = "".join(f'<li><a href="x{n}">A long title of the source number {n} that this article has been taken from, in full</a></li>' for n in range(3))
    text = main_text(f"<article><p>{STORY}</p><ul>{links}</ul></article><ul>{links}</ul>")
    assert text.startswith(STORY) and text.count("A long title") == 3


def test_quality_of_held_out_texts():
    chance = random.Random(1)
    words = ["".join(chance.choices("aeioutrnsl", k=4)) for _ in range(300)]
    # Made-up texts: sentences of many words against shouted or endlessly repeated ones.
    good = [" ".join(chance.choices(words, k=80)) for _ in range(600)]
    bad = [" ".join(w.upper() + "!!" for w in chance.choices(words, k=80)) if n % 2 else " ".join(w for w in chance.choices(words, k=8) for _ in range(12)) for n in range(330)]
    model = fit(good[:500] + bad[:300], np.array([1] * 500 + [0] * 300))
    rows = WordRows(model.rows)
    scores = model.score(np.array([pool(rows.of(text), model.vectors) for text in good[500:] + bad[300:] + [""]]))
    assert (scores[:100] > 0.5).mean() > 0.95 and (scores[100:-1] < 0.5).mean() > 0.9
    assert 0 <= scores[-1] <= 1


def test_a_step_frees_what_other_steps_remember():
    path = tokens.default_tokenizer()
    common.begin_step("tokens", tokens.forget_pieces)
    tokens.encode("some words", path)
    common.begin_step("tokens", tokens.forget_pieces)
    assert tokens._pieces.cache_info().currsize == 1
    common.begin_step("n-grams", jaccard.forget_words)
    assert tokens._pieces.cache_info().currsize == 0
    jaccard.ngram_set("some words", 2)
    common.begin_step("tokens", tokens.forget_pieces)
    assert not jaccard._hashes
