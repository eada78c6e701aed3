"""Find benchmark items in documents, also when their numbers, names and units were changed.

Texts become templates: every number, name and unit turns into a placeholder of
its kind. Windows of template words are hashed and joined with those of the
benchmark. Where windows meet, the whole item is laid over the document, word
by word. Where most of its own words are there, that settles it. A weaker match
also needs values that correspond: what stands for one value of the item should
be the same throughout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import stage, whole_text

WINDOW = 8
MIN_LITERALS = 4
MIN_COVERAGE = 0.5
# From this share of an item's own words on, its values may differ in any way.
SURE_LITERALS = 0.8
# Below it, so many of the different pairs of values must be the only ones of their item value.
MIN_CONSISTENT = 0.75
# Up to this many benchmark windows (24 bytes each) are sent to every executor.
BROADCAST_WINDOWS = 1_000_000

NUMBER, NAME, UNIT = "", "", ""
# What stands between words: blanks, punctuation and symbols of ASCII, Latin-1 and the general blocks.
SEPARATORS = r"[\x00-/:-@\[-`{-\xbf\xd7\xf7\u2000-\u2bff\u3000-\u303f]+"
# Words that often begin a sentence or title and are no names.
OPENERS = ("A|An|And|Are|As|At|But|By|Can|Did|Do|Does|For|From|He|How|I|If|In|Is|It|Let|Of|On|Or|She|That|The|Then|There|These|They|This|"
           "To|Was|We|Were|What|When|Where|Which|While|Who|Whose|Why|With|You")
# Measures that may follow a number.
UNITS = ("mm|cm|m|km|mg|g|kg|t|ml|cl|l|s|min|h|meters|metres|kilometers|kilometres|miles|feet|inches|grams|kilograms|"
         "pounds|ounces|liters|litres|gallons|seconds|minutes|hours|days|weeks|months|years|dollars|cents|euros|percent|"
         "degrees|watts|volts|kw|kwh|mph|kmh")


def _plain(text: Column) -> Column:
    """One token for each number: separators inside numbers go, and a unit is set apart."""
    return F.regexp_replace(F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", ""), r"(?<=\d)(?=\p{L})", " ")


def _names(text: Column) -> Column:
    """A placeholder for each capitalised word, also at the start of a sentence, that is no common opening word."""
    return F.regexp_replace(text, rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:{OPENERS})(?!\p{{L}}))\p{{Lu}}\p{{L}}*", NAME)


def _numbers(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\d+", NUMBER), rf"(?<={NUMBER} )(?:{UNITS})\b", UNIT)


def _split(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def words_of(text: Column) -> Column:
    """Lower-cased words and numbers without punctuation."""
    return _split(F.when(text.rlike(r"\d"), _plain(text)).otherwise(text))


def template_of(text: Column) -> Column:
    """The same words with placeholders for numbers, names and units."""
    return _split(F.when(text.rlike(r"\d"), _numbers(_names(_plain(text)))).otherwise(_names(text)))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where Spark works out ``value`` a single time for all its uses."""
    return F.transform(F.array(value), use)[0]


def _windows(template: Column, widths: list[int]) -> Column:
    """Hash and place of every window of each width; a text shorter than a width is one window."""
    def hashed(words: Column, width: int) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        return F.transform(places, lambda i: F.struct(F.xxhash64(F.slice(words, i + 1, width)).alias("hash"), i.alias("place")))
    return once(template, lambda words: F.flatten(F.array(*[hashed(words, width) for width in widths])))


def _item_windows(items: DataFrame) -> DataFrame:
    """All windows of the benchmark that hold enough words of their own.

    An item of up to ``WINDOW`` words is one window. One of less than two
    windows also has windows of half its length, so that a changed word in its
    middle leaves one whole.
    """
    n = F.size("template")
    widths = F.array_distinct(F.array(F.least(n, F.lit(WINDOW)), F.when((n > WINDOW) & (n < 2 * WINDOW), F.floor(n / 2).cast("int"))
                                      .otherwise(F.least(n, F.lit(WINDOW)))))
    cut = items.select("item", "template", F.explode(widths).alias("width"))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), F.size("template") - F.col("width"))).alias("item_place"))
    cut = cut.select("item", "width", "item_place", F.expr("slice(template, item_place + 1, width)").alias("window"))
    literals = F.expr(f"size(filter(window, w -> w not in ('{NUMBER}', '{NAME}', '{UNIT}')))")
    return cut.where(literals >= MIN_LITERALS).select("item", "width", F.xxhash64("window").alias("hash"), "item_place")


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    Returns (doc, content, item, place, coverage, changed): the document's key
    and text hash, the item's key, the word where the item begins, the share
    of its words found there, and how many placeholders hold another value.
    An item counts when at least half of its template is there, and either
    four fifths of its own words or values that mostly correspond. At least eight words must be there, or all of a shorter item.
    Every shared run of eight template words is found, four of them no
    placeholders; items with fewer than four such words are not searched for.
    Missing texts count as empty; rows with the same key and text count as one
    document.
    """
    items = stage(benchmark.select(F.col(item).alias("item"), whole_text(item_text).alias("item_text")).distinct()
                  .select("item", words_of(F.col("item_text")).alias("words"), template_of(F.col("item_text")).alias("template")),
                  "benchmark")
    known = stage(_item_windows(items), "benchmark-windows")
    widths = sorted(row["width"] for row in known.select("width").distinct().collect()) or [WINDOW]
    known = F.broadcast(known) if known.count() <= BROADCAST_WINDOWS else known
    keyed = docs.select(F.col(key).alias("doc"), F.xxhash64(whole_text(text)).alias("content"), whole_text(text).alias("body"))
    listed = (keyed.select("doc", "content", F.explode(_windows(template_of(F.col("body")), widths)).alias("window"))
              .select("doc", "content", "window.hash", "window.place"))
    meetings = stage(listed.join(known, "hash").select("doc", "content", "item", (F.col("place") - F.col("item_place")).alias("place"))
                     .distinct(), "meetings")

    found = meetings.select(F.col("doc").alias("_doc"), F.col("content").alias("_content")).distinct()
    texts = (keyed.join(found, keyed["doc"].eqNullSafe(found["_doc"]) & (keyed["content"] == found["_content"]), "left_semi")
             .dropDuplicates(["doc", "content"]))
    kinds = f"'{NUMBER}', '{NAME}', '{UNIT}'"
    laid = (meetings.withColumnsRenamed({"doc": "_doc", "content": "_content", "item": "_item"})
            .join(texts, F.col("_doc").eqNullSafe(F.col("doc")) & (F.col("_content") == F.col("content")))
            .join(items, F.col("_item").eqNullSafe(F.col("item")))
            .select("doc", "content", "item", "place", F.size("words").alias("n"), "words", "template",
                    F.expr(f"size(filter(template, w -> w not in ({kinds})))").alias("own_words"),
                    words_of(F.col("body")).alias("doc_words"), template_of(F.col("body")).alias("doc_template")))
    same = laid.select("doc", "content", "item", "place", "n", "own_words", once(F.struct("doc_words", "doc_template"), lambda doc: F.filter(
        F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.struct(
            F.get("template", i).alias("kind"), F.get(doc["doc_template"], F.col("place") + i).alias("doc_kind"),
            F.get("words", i).alias("own"), F.get(doc["doc_words"], F.col("place") + i).alias("other"))),
        lambda pair: pair["kind"] == pair["doc_kind"])).alias("same"))
    slots = F.expr(f"array_distinct(transform(filter(same, p -> p.kind in ({kinds})), p -> struct(p.own, p.other)))")
    sure = F.expr(f"size(filter(same, p -> p.kind not in ({kinds}))) >= {SURE_LITERALS} * own_words")
    consistent = F.expr(f"size(filter(slots, s -> size(filter(slots, t -> t.own = s.own)) = 1)) >= {MIN_CONSISTENT} * size(slots)")
    return (stage(same, "laid").withColumn("slots", slots)
            .withColumn("coverage", F.size("same") / F.col("n"))
            .where((F.col("coverage") >= MIN_COVERAGE) & (F.size("same") >= F.least("n", F.lit(WINDOW))) & (sure | consistent))
            .groupBy("doc", "content", "item")
            .agg(F.max(F.struct("coverage", "place", F.expr("size(filter(slots, s -> s.own <> s.other))").alias("changed"))).alias("best"))
            .select("doc", "content", "item", "best.place", "best.coverage", "best.changed"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    leaks = find_leaks(docs, benchmark, text, key).select(F.col("doc").alias("_doc"), F.col("content").alias("_content")).distinct()
    same = docs[key].eqNullSafe(leaks["_doc"]) & (F.xxhash64(F.coalesce(docs[text], F.lit(""))) == leaks["_content"])
    return docs.join(leaks, same, "left_anti")


def leaked_benchmark_items(spark, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or with changed values."""
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")]
    return find_leaks(*tables).select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "place", "coverage", "changed")
