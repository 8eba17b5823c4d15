"""The corpus operators on small tables with nulls, empty texts, ties, repeated rows and other columns."""

from __future__ import annotations

import math
import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import jaccard, language_model
from civicflow.llm.decontamination import find_leaks
from civicflow.llm.html_text import extract_text, main_text
from civicflow.llm.jaccard import near_duplicates
from civicflow.llm.language_model import score_texts
from civicflow.llm.packing import pack, token_pieces
from civicflow.llm.quality import fit_classifier, score_quality
from civicflow.llm.sharding import balance_groups, shard_documents
from civicflow.llm.similar_vectors import most_similar
from civicflow.llm.token_files import read_token_files, write_token_files
from civicflow.llm.tokens import default_tokenizer
from civicflow.llm.warc import read_archives, write_archives
from corpus_pipeline import drop_leaks, keep_good, keep_one_of_each

SCHEMA = "doc_id long, text string, score double, node long, lang string"


def _texts(count=60):
    chance = random.Random(4)
    words = ["".join(chance.choices("aeioutrnsl", k=5)) for _ in range(400)]
    texts = [" ".join(chance.choices(words, k=chance.randint(1, 90))) for _ in range(count)]
    rows = list(enumerate(texts)) + [(100 + n, texts[n] + " more") for n in range(9)]
    return rows + [(200, None), (201, ""), (202, " \n"), (203, "One two"), (204, "one TWO"), (204, "one TWO"), (205, texts[0] * 40)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, text, None, 1, "en") for n, text in _texts()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("block_rows", [512, 4])
def test_near_duplicates_equal_all_pairs(docs, monkeypatch, block_rows):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", block_rows)
    rows = _texts()
    sets = [set(jaccard.ngram_set(text, 4).tolist()) for _, text in rows]
    group = [n for n, _ in rows]
    for _ in rows:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 85 * len(one | other):
                    group[a] = min(group[a], group[b])
    want = sorted((n, len(found), least) for (n, _), found, least in zip(rows, sets, group, strict=True))
    assert sorted(map(tuple, near_duplicates(docs, 4, 85).collect())) == want


def test_packing_and_token_files_hold_all_ids(spark, docs):
    pieces = pack(token_pieces(docs, default_tokenizer(), 1, 128), 128).collect()
    filled = {}
    for row in pieces:
        assert len(row["ids"]) == 4 * row["length"]
        filled.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in filled.values():
        places.sort()
        assert [at for at, _ in places] == [sum(size for _, size in places[:n]) for n in range(len(places))]
        assert sum(size for _, size in places) <= 128
    files = read_token_files(spark, write_token_files(docs, default_tokenizer(), 1)).orderBy("start").collect()
    assert [row["doc_id"] for row in files] == sorted(n for n, _ in _texts())
    assert sum(len(row["ids"]) for row in files) == 4 * sum(row["length"] for row in pieces)


def test_shards_are_even_and_keep_copies_together(docs):
    rows = shard_documents(docs.where("doc_id <> 205"), 4).collect()
    by_shard, of_text = {}, {}
    for row in rows:
        by_shard.setdefault(row["shard"], []).append(row)
        if row["size"] > 1:
            of_text.setdefault(row["text_crc32"], set()).add(row["shard"])
    assert all(sorted(r["slot"] for r in found) == list(range(len(found))) for found in by_shard.values())
    assert all(len(shards) == 1 for shards in of_text.values())
    sizes = [sum(r["size"] for r in found) for found in by_shard.values()]
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes)


def test_a_large_group_is_made_up_for_by_small_ones(spark):
    groups = spark.range(0, 40_000, numPartitions=4).select(
        F.col("id").cast("string").cast("binary").alias("group_key"),
        F.when(F.col("id") == 7, 800_000).otherwise(50 + F.col("id") % 101).cast("long").alias("bytes"))
    sizes = [row["bytes"] for row in balance_groups(groups, 4).join(groups, "group_key").groupBy("shard").agg(
        F.sum("bytes").alias("bytes")).collect()]
    assert len(sizes) == 4 and max(sizes) < 1.001 * sum(sizes) / 4


def test_leaks_with_other_values(spark, no_docs):
    item = "If Anna pays 12 dollars for 3 kg of fine red apples near the old town hall, what does one cost"
    texts = {1: item, 2: item.replace("Anna", "Bob").replace("12", "99").replace("kg", "lbs"), 3: None, 4: "",
             5: "Nobody pays for apples near the town, but what one costs there is known to all of us."}
    leaks = find_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                       spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string"))
    assert {(row["doc_id"], row["item_id"], row["same_values"]) for row in leaks.collect()} == {(1, 7, True), (2, 7, False)}


def test_leaks_in_capitals(spark):
    item = "A farmer, who owns nine brown cows, sells two of them and buys a goat for the children"
    found = find_leaks(spark.createDataFrame([(1, "Look: " + item.upper()), (2, item.title())], "doc_id long, text string"),
                       spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted((row["doc_id"], row["coverage"], row["same_values"]) for row in found.collect()) == [(1, 1.0, True), (2, 1.0, True)]


def test_short_questions_leak_word_for_word(spark):
    items = [(1, "What is 12 times 35?"), (2, "Convert 45 miles to km"), (3, "12 + 7 = ?")]
    texts = [(1, "So what is 12 times 35? Think."), (2, "Please convert 45miles to km."), (3, "Is 12 + 7 = 19?"), (4, "What is 13 times 35?")]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((row["doc_id"], row["item_id"]) for row in found.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_single_words_and_other_signs_are_no_leaks(spark):
    items = [(1, "Why?"), (2, "12 + 7 = ?"), (3, "What is 12 times 35?")]
    texts = [(1, "Nobody knows why it is."), (2, "On 12/7 we met."), (3, "What is it? 12 times 35"), (None, "What is 12 times 35"), (4, "What is"), (4, "12 times 35")]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.collect() == []


def test_leaks_go_row_by_row_from_the_pipeline(spark):
    item = "A farmer, who owns nine brown cows, sells two of them and buys a goat for the children"
    folder = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    part = "We know that a farmer, who owns nine brown cows, sells some of his land."
    rows = [(None, item, "x"), (None, "Fine.", "x"), (1, item, "y"), (1, "Fine too.", None), (2, part, "z"), (3, None, "z"), (4, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, coverage string")
    kept = drop_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([row for row in rows if row[1] != item], key=str)
    assert drop_leaks(spark, docs.limit(0), folder).count() == 0


def test_rejected_rows_go_from_the_pipeline_one_by_one(spark):
    chance = random.Random(2)
    words = ["".join(chance.choices("aeioutrnsl", k=4)) for _ in range(300)]
    # Made-up texts: sentences of many words against shouted ones.
    texts = [" ".join(w.upper() + "!!" if n % 2 else w for w in chance.choices(words, k=80)) for n in range(600)]
    folder = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame([(n, 1 - n % 2) for n in range(590)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    twice = next(n for n in range(0, 590, 2) if zlib.crc32(str(n).encode()) % 3 == 1)  # a label that isn't learned
    rows = [(n if n < 590 else None, text, 0.5) for n, text in enumerate(texts)] + [(twice, texts[1], 0.5)] * 2
    kept = keep_good(spark, spark.createDataFrame(rows, "doc_id long, text string, score double"), folder).collect()
    good = [row for row in rows if row[1] == row[1].lower()]
    assert len({*map(tuple, kept)} & {*good}) > 0.97 * len(good)
    assert all(row["text"] == row["text"].lower() for row in kept if row["doc_id"] in (None, twice))


def test_archives_refer_to_the_first_copy(spark):
    long = "<p>" + "é" * 60 + "</p>"
    pages = [(3, "u", long), (1, None, long), (2, "v w", long), (4, "x", "short"), (5, "x", "short"), (6, "y", None)]
    found = read_archives(spark, write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), "2025-01-01T00:00:00Z"))
    assert {row["page_id"]: (row["record_type"], row["refers_to"], row["payload_bytes"]) for row in found.collect()} == {
        1: ("response", None, 127), 2: ("revisit", 1, 127), 3: ("revisit", 1, 127), 4: ("response", None, 5),
        5: ("response", None, 5), 6: ("response", None, 0)}


def test_nearest_vectors_skip_unusable_ones(spark):
    rows = [(n, [float(n % 5), 1.0, -0.5]) for n in range(12)] + [(20, None), (21, [1.0, None, 2.0]), (22, [float("nan"), 1.0, 1.0]), (23, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = most_similar(vectors, vectors.where("vec_id IN (0, 4, 20)"), 3).orderBy("query_id", "rank").collect()
    whole = {n: np.floor(64 * np.array(v)) for n, v in rows[:12]}
    want = [(q, rank, n, score) for q in (0, 4) for rank, (score, n) in enumerate(
        sorted(((int(whole[q] @ whole[n]), n) for n in whole if n != q), key=lambda x: (-x[0], x[1]))[:3], 1)]
    assert [tuple(row) for row in found] == want


def test_scores_of_very_large_vectors_are_exact(spark):
    rows = [(n, [float(2**40 + n), float(2**21 * n + 1), -3.0]) for n in range(8)]
    vectors = spark.createDataFrame([*rows, (20, [1e300, 1.0, 1.0])], "vec_id long, embedding array<double>")
    found = {(row["query_id"], row["vec_id"]): row["score"] for row in most_similar(vectors, vectors, 20, scale=1).collect()}
    whole = {n: [int(x) for x in row] for n, row in [*rows, (20, [1e300, 1.0, 1.0])]}
    for (one, other), score in found.items():
        assert score == min(sum(a * b for a, b in zip(whole[one], whole[other])), 2**63 - 1)
    assert len(found) == 9 * 8


def test_repeated_vectors_count_once(spark):
    rows = [(n, [float(n), 1.0]) for n in range(9)]
    once, twice = (spark.createDataFrame(x, "vec_id long, embedding array<float>") for x in (rows, rows + rows[:5]))
    want = most_similar(once, once.where("vec_id < 2"), 4).collect()
    assert sorted(most_similar(twice, twice.where("vec_id < 2"), 4).collect()) == sorted(want)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = [" ".join(f"w{n}x{at}" for at in range(60)) for n in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1] + " more"), (5, texts[2]), (5, texts[3]), (6, texts[3] + " more")]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(kept) == 4 and {row["text"].split()[0] for row in kept} == {text.split()[0] for text in texts}
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert [row["component_id"] for row in groups if row["doc_id"] == 6] == [5]


def test_main_text_in_other_languages():
    story = "Vanhassa kaupungissa asui kerran kalastaja, joka lähti joka aamu merelle ennen auringon nousua."
    html = f"<nav><a href='x'>Etusivu</a></nav><div><p>{story}</p><p>{story}</p></div><footer>Yhteystiedot</footer>"
    assert main_text(html) == f"{story} {story}"


def test_language_model_counts_and_probabilities(docs):
    rows = score_texts(docs, F.col("doc_id") % 7 != 2, "lang").collect()
    texts = _texts()
    train = [w for n, t in texts if n % 7 != 2 for w in [*(t or "").lower().split(), None]]
    known = set(train)
    assert len(rows) == len(texts)
    for row in rows:
        assert row["train_tokens"] == len(train) and row["score"] < 0
    base = {n: sum(math.log10((train.count(w) + 1) / (len(train) + len(known) + 1)) for w in [*(t or "").lower().split(), None]) for n, t in texts[:12]}
    counts = {n: sum(w in known for w in [*(t or "").lower().split(), None]) for n, t in texts}
    for row in rows:
        assert row["n_known"] == counts[row["doc_id"]]
        assert row["base_score"] == pytest.approx(base.get(row["doc_id"], row["base_score"]))


def test_training_texts_are_scored_like_any_others(spark):
    """A probability depends on the text alone, not on whether the model has learned from it."""
    texts = [text for _, text in _texts(20)[:20]]
    rows = [(n, text) for n, text in enumerate(texts)] + [(100 + n, text) for n, text in enumerate(texts)]
    scores = {row["doc_id"]: row["score"] for row in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert all(scores[n] == pytest.approx(scores[100 + n], rel=1e-5) for n in range(20))


def test_probabilities_of_all_short_texts_add_up_to_no_more_than_one(spark):
    chance = random.Random(6)
    words = ["".join(chance.choices("aeioutrnsl", k=5)) for _ in range(40)]
    # Invented texts of no or one word; new words get what the known ones leave.
    rows = [(n, chance.choice(words)) for n in range(400)] + [(1000 + n, word) for n, word in enumerate([*words, ""])]
    scores = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000).where("doc_id >= 1000").collect()
    assert 0.8 < sum(10 ** row["score"] for row in scores) <= 1 + 1e-6


def test_a_long_text_is_read_in_parts(spark, monkeypatch):
    text = " ".join(random.Random(7).choices(["one", "two", "three"], k=5000))
    rows = spark.createDataFrame([(1, text), (2, "one two")], "doc_id long, text string")
    whole = score_texts(rows, F.lit(True)).where("doc_id = 1").first()
    parts = [*language_model._parts(text)]
    monkeypatch.setattr(language_model, "PART_BYTES", 1000)
    cut = [*language_model._parts(text)]
    assert len(parts) == 1 and len(cut) > 10 and sum(cut, []) == parts[0]
    assert whole["n_tokens"] == whole["n_known"] == 5001


def test_language_model_knows_the_order_of_words_and_every_topic(spark):
    chance = random.Random(5)
    words = ["".join(chance.choices("aeioutrnsl", k=5)) for _ in range(60)]
    line = " ".join(words)
    mixed = " ".join(chance.sample(words, len(words)))
    # Invented texts: six topics go on differently after the same beginning.
    rows = [(n, line, "a") for n in range(20)] + [(100 + n, f"start {words[n % 6]}", f"topic {n % 6}") for n in range(120)]
    rows += [(900, line, "a"), (901, mixed, "a")] + [(910 + n, f"start {words[n]}", f"topic {n}") for n in range(6)]
    rows += [(920 + n, f"start {words[n]}", f"topic {(n + 1) % 6}") for n in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, topic string")
    score = {row["doc_id"]: row["score"] for row in score_texts(docs, F.col("doc_id") < 900, "topic").collect()}
    assert score[900] > score[901] + 10
    assert all(score[910 + n] > score[920 + n] for n in range(6))


def test_empty_tables_give_empty_results(spark, no_docs):
    assert near_duplicates(no_docs, 4, 85).count() == 0
    assert pack(token_pieces(no_docs, default_tokenizer(), 1, 128), 128).count() == 0
    assert read_token_files(spark, write_token_files(no_docs, default_tokenizer(), 1)).count() == 0
    assert shard_documents(no_docs, 4).count() == 0
    assert find_leaks(no_docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert score_texts(no_docs, F.lit(True)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_text(pages).count() == 0
    assert read_archives(spark, write_archives(pages, "2025-01-01T00:00:00Z")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert most_similar(vectors, vectors, 3).count() == 0
    model = fit_classifier(no_docs, spark.createDataFrame([], "doc_id long, label int"))
    assert score_quality(no_docs, model).count() == 0


def test_bits_are_counted_together_as_one_by_one():
    # texts made up for the test
    texts = [" ".join(random.Random(seed).choices(["one", "two", "three", "Ünique", f"rare{seed}"], k=200)) for seed in range(5)]
    parts = [part for text in texts for part in language_model._parts(text)]
    codes = language_model.Codes({b"one": 300, b"two": 200, b"three": 200, b" ": 5}, 1005)
    bits = language_model.Bits(parts, np.arange(5, dtype=np.uint32) % 2, codes, 1 << 10)
    bits.open(np.arange(bits.size.sum()))
    for context in range(language_model.CONTEXTS):
        table = np.zeros(2 << 10, dtype=np.uint32)
        bits.count(context, table)
        assert table.tolist() == np.bincount(bits.slots(context) * 2 + bits.value, minlength=2 << 10).tolist()
