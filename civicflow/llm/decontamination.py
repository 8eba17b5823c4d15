"""Benchmark questions in a corpus, also with other numbers, names or units in them.

Texts become templates: numbers, names and units turn into typed placeholders.  Windows of template
words that a document shares with a benchmark item are found by a hash join, and the values behind
the placeholders must map one to one, as they do when a question is asked anew with other values.
Windows of the plain words are compared too: they find passages in capitals, where names can't be told
from other words, and short or number-heavy questions, whose templates say too little.  Questions that are
shorter than a window match only in full and with their signs, and single words never do.
Everything runs on Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import stored

#: Words of a template window, and how many of them must be more than placeholders.
WINDOW = 8
LITERALS = 5
#: Window keys up to this number (8 bytes each) are sent to every executor; more are joined by a shuffle.
BROADCAST_KEYS = 500_000

UNITS = """mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec secs min mins h hr hrs inch inches foot feet yard yards mile miles
meter meters metre metres kilometer kilometers kilometre kilometres gram grams kilogram kilograms pound pounds ounce
ounces ton tons liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks
month months year years dollar dollars euro euros cent cents percent degree degrees kmh mph""".split()
#: A placeholder's mark is followed by its value: ``#12``, ``~km``, ``@Anna``.
_MARKS = "#~@"


def template_words(text: Column, with_values: bool) -> Column:
    """Words of a text's template in lower case; placeholders hold their values, or only their marks.

    A name is a capitalised word within a sentence; a unit stands behind a number.
    """
    def value(group: str) -> str:
        return group if with_values else ""

    text = F.regexp_replace(text, r"([\p{Ll},;] )(\p{Lu}[\p{L}\p{M}]*)", "$1@" + value("$2"))
    text = F.regexp_replace(text, r"(\d)[.,](?=\d)", "$1")
    text = F.regexp_replace(text, rf"(\d+)(?:\s?({'|'.join(UNITS)})(?![\p{{L}}\p{{M}}]))", f" #{value('$1')} ~{value('$2')} ")
    text = F.regexp_replace(text, r"(?<![#\d])\d+", " #" + value("$0") + " ")
    return F.filter(F.split(F.lower(text), rf"[^\p{{L}}\p{{M}}\p{{N}}{_MARKS}]+"), lambda word: word != "")


def plain_words(text: Column) -> Column:
    """All words and numbers of a text in lower case; a unit is a word of its own."""
    text = F.regexp_replace(text, r"(\d)[.,](?=\d)", "$1")
    text = F.regexp_replace(text, r"(\d)(?=\p{L})", "$1 ")
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` computed once per row, however often or deep it is used."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _beside(values: Column, step: int) -> Column:
    """Hashes of each element and the one ``step`` places on; shorter arrays have none."""
    size = F.greatest(F.size(values) - step, F.lit(0))
    return F.zip_with(F.slice(values, 1, size), F.slice(values, F.lit(step + 1), size), lambda a, b: F.xxhash64(a, b))


def _window_hashes(words: Column, widths: list[int], plain: bool) -> Column:
    """``plain, width, at, window`` of all windows of 1 to 8 words: first position (from 1) and hash.

    Pairs are hashed, then pairs of pairs, then two overlapping fours, so the work doesn't grow with the width.
    """
    def placed(parts: Column, width: int, step: int) -> Column:
        return F.transform(_beside(parts, step), lambda window, at: F.struct(
            F.lit(plain).alias("plain"), F.lit(width).alias("width"), (at + 1).alias("at"), window.alias("window")))

    def all_widths(ones: Column, twos: Column, fours: Column) -> Column:
        short = {1: (ones, 0), 2: (twos, 0), 3: (twos, 1)}
        return F.concat(*[placed(short[width][0], width, short[width][1]) if width in short else placed(fours, width, width - 4)
                          for width in widths])

    return _with(F.transform(words, lambda word: F.xxhash64(word)), lambda ones: _with(
        _beside(ones, 1), lambda twos: _with(_beside(twos, 2), lambda fours: all_widths(ones, twos, fours))))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of every item's template and of its plain words; one shorter than ``WINDOW`` words is a window as a whole.

    Template windows with fewer than ``LITERALS`` words besides placeholders say too little and are left out.
    """
    text, found = F.col("text"), []
    for plain, words, values in ((False, template_words(text, False), template_words(text, True)),
                                 (True, plain_words(text), plain_words(text))):
        items = benchmark.where(text.isNotNull()).select("item_id", words.alias("words"), values.alias("values"))
        windows = items.select("*", F.explode(_window_hashes(F.col("words"), list(range(1, WINDOW + 1)), plain)).alias("found"))
        found.append(windows.where(F.col("found.width") == F.least(F.size("words"), F.lit(WINDOW))).select(
            "item_id", "found.plain", "found.width", "found.window", F.slice("words", F.col("found.at"), F.col("found.width")).alias("words"),
            F.slice("values", F.col("found.at"), F.col("found.width")).alias("values")))
    literal = F.filter("words", lambda word: ~word.isin(*_MARKS))
    return found[0].where(F.size(literal) >= LITERALS).unionByName(found[1].where("width > 1")).distinct()


def _with_signs(text: Column) -> Column:
    """Words and signs of a text in lower case, with a space around each; closing marks are left out."""
    parts = F.regexp_extract_all(F.lower(F.regexp_replace(text, r"[\s.?!:;]+\z", "")), F.lit(r"\p{N}+|[\p{L}\p{M}]+|[^\p{L}\p{M}\p{N}\s]"), 0)
    return F.concat(F.lit(" "), F.array_join(parts, " "), F.lit(" "))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item or part of it, word for word or with other values.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored, and null texts match nothing.  Returns ``doc_id, item_id, windows`` (how many of the
    item's windows the document has: of its template or of its plain words, where it has the larger
    share), ``coverage`` (that share) and ``same_values`` (whether they all have the very values of the
    item).  Documents without a match have no row.  Rows with the same ``doc_id`` count as one document, and
    those without one are left out.
    """
    items = stored(benchmark_windows(benchmark), "benchmark-windows")
    widths = {False: {WINDOW}, True: {WINDOW}}
    for row in items.select("plain", "width").distinct().collect():  # 2 * WINDOW at most
        widths[row["plain"]].add(row["width"])
    keys = items.select("plain", "window").distinct()
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    texts = docs.select("doc_id", "text")
    windows = F.explode(F.concat(_window_hashes(template_words(F.col("text"), False), sorted(widths[False]), False),
                                 _window_hashes(plain_words(F.col("text")), sorted(widths[True]), True))).alias("found")
    hit = stored(texts.select("doc_id", windows).select("doc_id", "found.*").join(keys, ["plain", "window"], "left_semi"),
                 "window-matches")
    # The words and values matter only in the few documents that share a window.
    places = hit.groupBy("doc_id").agg(F.collect_set(F.struct("plain", "window", "at", "width")).alias("places"))

    def cut(place: Column, words: Column, exact: Column) -> Column:
        return F.slice(F.when(place["plain"], exact).otherwise(words), place["at"], place["width"])

    own = _with(plain_words(F.col("text")), lambda exact: _with(template_words(F.col("text"), False), lambda marks: _with(
        template_words(F.col("text"), True), lambda full: F.transform("places", lambda place: F.struct(
            place["plain"].alias("plain"), place["window"].alias("window"), cut(place, marks, exact).alias("words"),
            cut(place, full, exact).alias("own"))))))
    found = stored(texts.join(places, "doc_id").select("doc_id", F.explode(own).alias("found"))
                   .select("doc_id", "found.*"), "matched-windows")
    pairs = F.array_distinct(F.filter(F.arrays_zip(F.col("own").alias("own"), F.col("values").alias("values")),
                                      lambda pair: F.substring(pair["own"], 1, 1).isin(*_MARKS)))
    one_to_one = ((F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda pair: pair["own"]))))
                  & (F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda pair: pair["values"])))))
    matched = found.join(items, ["plain", "window", "words"]).where(F.col("plain") | one_to_one).groupBy("doc_id", "item_id", "plain").agg(
        F.countDistinct("window").alias("windows"), F.min(F.col("own") == F.col("values")).alias("same_values"))
    if widths[True] - {WINDOW}:  # some items are short
        short = items.where(F.col("plain") & (F.col("width") < WINDOW)).select("item_id").distinct()
        asked = benchmark.join(short, "item_id").select("item_id", _with_signs(F.col("text")).alias("asked"))
        pairs = matched.where("plain").select("doc_id", "item_id").join(asked, "item_id")
        whole = texts.join(pairs, "doc_id").where(F.contains(_with_signs(F.col("text")), F.col("asked"))).select("doc_id", "item_id", F.lit(True).alias("plain"))
        matched = matched.join(short.withColumn("plain", F.lit(True)), ["item_id", "plain"], "left_anti").unionByName(
            matched.join(whole.distinct(), ["doc_id", "item_id", "plain"], "left_semi"), allowMissingColumns=True)
    totals = items.groupBy("item_id", "plain").agg(F.countDistinct("window").alias("total"))
    best = F.max(F.struct((F.col("windows") / F.col("total")).alias("coverage"), (~F.col("plain")).alias("template"), "windows", "same_values"))
    return matched.join(totals, ["item_id", "plain"]).groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.windows", "best.coverage", "best.same_values")
