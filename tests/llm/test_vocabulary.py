"""Terms, fingerprints and spellings of small corpora against brute force in plain Python."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from civicflow.llm import fingerprints, source_divergence, spelling

SCHEMA = "doc_id long, text string, lang string, source string, n long, key string, word string, fingerprint long"


def _table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 1, "k", "w", 7) for row in rows], SCHEMA).repartition(3)


def _corpus(count, seed=1):
    chance = random.Random(seed)
    words = ["".join(chance.choices("abdeilnorstué", k=chance.randint(2, 9))) for _ in range(150)]
    rows = []
    for at in range(count):
        text = " ".join(chance.choices(words, weights=range(1, 151), k=chance.randint(1, 60)))
        rows.append((at, text.title() if at % 3 else text, chance.choice(["en", "fr"]), chance.choice("abc")))
    odd = [(900, None, "en", "empty"), (901, "", None, "a"), (902, "12 -- 3", "de", None), (903, "12", "de", "b"), (None, "Née 日本 née", "en", "a")]
    return rows + odd + rows[:4] + [(950, rows[0][1] * 300, "en", "c")]


def _divergence(rows, min_docs, top):
    rows = [tuple(x or "" for x in row[1:]) for row in rows]
    lower = str.maketrans({chr(n): chr(n + 32) for n in range(65, 91)})
    found = [(lang, source, Counter(x.translate(lower) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text))) for text, lang, source in rows]
    want = []
    for lang in {x[0] for x in found}:
        docs, whole, groups = Counter(), Counter(), defaultdict(Counter)
        for other, source, terms in found:
            if other == lang:
                docs.update(set(terms))
                whole.update(terms)
                groups[source].update(terms)
        kept = [term for term in whole if docs[term] >= min_docs]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        share, q = {source: shares(counts) for source, counts in groups.items()}, shares(whole)
        for source, p in share.items():
            pairs = [(sum((p[t] - r[t]) ** 2 // (p[t] + r[t]) for t in kept), other) for other, r in share.items() if other != source]
            terms = [((p[t] - q[t]) ** 2 // (p[t] + q[t]), t) for t in kept if groups[source][t] and p[t] > q[t]]
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda x: (-x[0], x[1].encode()))[:limit]
                want += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(want)


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_brute_force(spark, monkeypatch, small):
    if small:  # several chunks of terms and tiles of sources, and counters handed on early
        monkeypatch.setattr(source_divergence, "COMPARED_CELLS", 40)
        monkeypatch.setattr(source_divergence, "TILE_SOURCES", 2)
        monkeypatch.setattr(source_divergence, "HELD_COUNTS", 20)
    rows = _corpus(150)
    found = source_divergence.source_divergence(_table(spark, rows), 10, 4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == _divergence(rows, 10, 4)


def test_long_texts_are_read_in_parts_that_end_at_spaces():
    text = b"ab cd  efg h " * 50 + b"x" * 100
    parts = [*source_divergence.slices(text, 7)]
    assert b"".join(parts) == text and len(parts) > 50
    assert b" ".join(parts).split() == text.split()


def test_close_fingerprints_share_a_key():
    chance = np.random.default_rng(3)
    one = chance.integers(0, 1 << 64, 4000, dtype=np.uint64)
    flips = chance.integers(0, 64, (2, 4000)).astype(np.uint64)
    other = one ^ (np.uint64(1) << flips[0])
    other[::2] ^= np.uint64(1) << flips[1, ::2]
    (keys, rows), (others, places) = fingerprints.segment_keys(one), fingerprints.segment_keys(other)
    assert {*range(4000)} == {row for row, _ in {*zip(rows, keys)} & {*zip(places, others)}}
    assert len(keys) <= 3 * 6 * 4000


def test_every_word_is_within_three_bits_of_one_codeword():
    nearest = fingerprints.nearest_codeword(np.arange(1 << 23))
    assert (np.bincount(nearest) == 1 << 11).all()
    assert (np.bitwise_count(np.flatnonzero(nearest == 0)) <= 3).all()


def _print(text, words):
    found = [x for x in re.split(r"[\x20\x09-\x0D]+", (text or "").translate({n: n + 32 for n in range(65, 91)})) if x]
    grams = [" ".join(found[at:at + words]) for at in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("compared", [64, 2])
def test_fingerprint_groups_equal_all_pairs(spark, monkeypatch, compared):
    monkeypatch.setattr(fingerprints, "COMPARED", compared)
    monkeypatch.setattr(fingerprints, "_BLOCK", 16)
    rows = _corpus(80)
    long = max((row[1] or "" for row in rows[:80]), key=len) + " " + " ".join(str(n) for n in range(400))
    rows += [(2000 + n, f"{long} {n}", "en", "a") for n in range(40)] + [(3000, long + " 2 3", "en", "a")]
    prints = [_print(row[1], 3) for row in rows]
    assert prints[:80] == [fingerprints.fingerprint(row[1].encode(), 3) for row in rows[:80]]
    group = [row[0] if row[0] is not None else 10**9 for row in rows]
    changed = True
    while changed:
        changed = False
        for a, one in enumerate(prints):
            for b, other in enumerate(prints):
                if group[b] < group[a] and (one ^ other).bit_count() <= 2:
                    group[a], changed = group[b], True
    want = sorted((row[0] or 0, f"{one:016x}", least if least < 10**9 else -1) for row, one, least in zip(rows, prints, group, strict=True))
    found = fingerprints.fingerprint_groups(_table(spark, rows), 3).collect()
    assert sorted((row[0] or 0, row[1], -1 if row[2] is None else row[2]) for row in found) == want


def _one_edit(one, other):
    if len(one) > len(other):
        one, other = other, one
    at = next((n for n, (a, b) in enumerate(zip(one, other)) if a != b), len(one))
    return one != other and len(other) - len(one) < 2 and one[at + (len(one) == len(other)):] == other[at + 1:]


def _variants(rows, letters, times, one_in):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate({n: n + 32 for n in range(65, 91)})
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if drawn % one_in else run[:drawn % len(run)] + run[drawn % len(run) + 1:]] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= letters and n >= 2}
    form, want = {}, []
    for word, n in counts.items():
        near = [x for x in counts if abs(len(x) - len(word)) < 2 and _one_edit(word, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best is not None and counts[best] >= times * n else None
        want.append([word, n, len(near), form[word], counts.get(form[word])])
    for row in want:
        root = row[0]
        while form[root] is not None:
            root = form[root]
        row.append(root)
    return sorted(map(tuple, want), key=str)


def test_spelling_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 50)
    chance = random.Random(8)
    words = ["".join(chance.choices("abé", k=chance.randint(4, 6))) for _ in range(60)]
    words += ["x" * 59, "x" * 60, "x" * 61, "ab" * 40 + "c", "ab" * 40, "ab" * 40 + "cd"]
    rows = [(n, " ".join(chance.choices(words, weights=[2 ** (at % 9) for at in range(len(words))], k=90)).title(), "en", "a") for n in range(60)]
    rows += [(None, "Caféab caféab ×÷ª", "en", "a"), (70, None, "en", "a"), (71, "", "en", "a"), rows[0]]
    counted = spelling.word_counts(_table(spark, rows), 4, 2, 31)
    found = spelling.spelling_variants(counted, 3)
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    want = _variants(rows, 4, 3, 31)
    assert sorted(map(tuple, found.collect()), key=str) == want
    assert any(row[3] not in (None, row[5]) for row in want)


def test_prefix_counts_of_short_and_long_texts(monkeypatch):
    monkeypatch.setattr(source_divergence, "JOINED_BYTES", 40)
    texts = [None, b"", b"One two ones", b"on " * 30 + b"twofold", b"a", "été one-two".encode(), b"onerous tw", b"A"]
    for size in (3, 6):
        want = Counter()
        for text in texts:
            want.update({term[:size] for terms in source_divergence.terms_of(text) for term in terms})
        found: Counter = Counter()
        for numbers, counts in source_divergence.prefix_counts(texts, size):
            for number, n in zip(numbers.tolist(), counts.tolist(), strict=True):
                found[number.to_bytes(size, "big").rstrip(b"\0")] += n
        assert found == want


def test_neighbourhoods_of_few_words_are_not_broadcast(spark, capsys, tmp_path):
    spark.createDataFrame([("harbour", 2), ("harbor", 3)], "word string, n long").write.parquet(str(tmp_path / "words"))
    spelling.near_words(spark.read.parquet(str(tmp_path / "words"))).explain()
    assert "SortMergeJoin [key" in capsys.readouterr().out


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert source_divergence.source_divergence(docs, 10, 10).collect() == []
    assert fingerprints.fingerprint_groups(docs, 3).collect() == []
    assert spelling.spelling_variants(spelling.word_counts(docs, 7, 2, 31), 10).collect() == []
