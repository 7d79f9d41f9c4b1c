"""Delete runs of lines that an earlier document, or an earlier place, already holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import row_key

# Shortest run of lines that counts as repeated, and the words that make a shorter one count too.
RUN_LINES = 3
RUN_WORDS = 50
# A word; in scripts written without spaces (Thai, Lao, kana, Han), two characters.
WORD = r"[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]{1,2}|[^\s\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]+"


def _count_words(text: Column) -> Column:
    """Words of a line. Single spaces are counted where they tell the number, which is much faster than ``WORD``."""
    spaced = (F.octet_length(text) * 4 < F.char_length(text) * 5) & ~F.contains(text, F.lit("  ")) & ~F.contains(text, F.lit("\t"))
    spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(spaced, spaces + 1).otherwise(F.regexp_count(text, F.lit(WORD)))


def _windows(size: int, least_words: int = 0) -> Column:
    """All windows of ``size`` lines that hold ``least_words`` words or more."""
    def counts(start: Column) -> Column:
        fits = start + size - 1 <= F.size("hashes")
        if not least_words:
            return fits
        return fits & (F.aggregate(F.slice("words", start, size), F.lit(0), lambda n, x: n + x) >= least_words)

    return F.transform(
        F.filter(F.transform("hashes", lambda x, i: i + 1), counts),
        lambda i: F.struct(
            F.array_min(F.slice("places", i, size)).alias("place"),
            F.xxhash64(F.slice("hashes", i, size), F.lit(1)).alias("content"),
            i.alias("start"), F.slice("numbers", i, size).alias("numbers")))


def shared_places(docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """Lines whose fingerprint is chosen at two places or more: doc_id, key (see ``row_key``), place and windows ``around``.

    Winnowing: a window is ``run_lines`` consecutive lines, or fewer that hold
    ``run_words`` words or more. The hash of its least line is its fingerprint,
    so equal windows choose equal lines. Each chosen line is one row, however
    many windows choose it.
    """
    lines = (docs.filter("text is not null")
             .select("doc_id", row_key("doc_id", "text").alias("key"),
                     F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("text"))),
                              lambda x: F.trim(F.translate(x["text"], "\t\r\x0b\x0c", "    ")) != "").alias("lines"))
             .select("doc_id", "key", F.transform("lines", lambda x: x["line"]).alias("numbers"),
                     F.transform("lines", lambda x: F.xxhash64(x["text"])).alias("hashes"),
                     F.transform("lines", lambda x: _count_words(x["text"])).alias("words"))
             .dropDuplicates(["key"]))
    lines = lines.withColumn("places", F.transform("hashes", lambda x, i: F.struct(x.alias("hash"), i.alias("line"))))
    windows = F.concat(_windows(run_lines), *[_windows(n, run_words) for n in range(1, run_lines)])
    chosen = (lines.select("doc_id", "key", F.explode(windows).alias("w"))
              .groupBy("doc_id", "key", F.col("w.place").alias("place"))
              .agg(F.collect_list(F.struct("w.content", "w.start", "w.numbers")).alias("around"))
              .withColumn("fingerprint", F.col("place.hash")))
    shared = chosen.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("fingerprint")
    return chosen.join(shared, "fingerprint").select("doc_id", "key", F.col("place.line").alias("place"), "around")


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """Where ``docs`` (doc_id, text) repeat earlier runs: key (see ``row_key``) and ``repeated``, ascending line numbers from 0.

    Matches are extended both ways from the shared places: every window around
    one is compared with the windows around the others. All but the first of
    equal windows, in order of doc_id, are repeated, and together they make up
    the longest matching runs.
    """
    around = (shared_places(docs, run_lines, run_words).select("doc_id", "key", F.explode("around").alias("w"))
              .select(F.struct("doc_id", "key", "w.start").alias("at"), "w.content", "w.numbers"))
    first = around.groupBy("content").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    again = (F.col("at.key") != F.col("first.key")) | (F.col("at.start") >= F.col("first.start") + F.size("numbers"))
    return (around.join(first.drop("n"), "content").filter(again)
            .select(F.col("at.key").alias("key"), F.explode("numbers").alias("line"))
            .groupBy("key").agg(F.array_sort(F.collect_set("line")).alias("repeated")))


def _flags(numbers: Column) -> Column:
    """An array that is true at each of the ascending ``numbers`` and false between them."""
    return F.flatten(F.transform(numbers, lambda n, i: F.concat(
        F.array_repeat(F.lit(False), n - F.coalesce(F.get(numbers, i - 1), F.lit(-1)) - 1), F.array(F.lit(True)))))


def remove_repeated_runs(docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text and any others) without later copies of long runs of lines.

    A run is long with ``run_lines`` lines or with ``run_words`` words, so a
    single long line counts, and so does a document of one line. The first copy
    stays, in order of doc_id and then of place; null ids come first. Lines
    without words are neither compared nor deleted. Of a run that overlaps its
    own copy, the first lines that make a long run stay. A document may
    end up empty but never goes. Null and empty texts stay as they are.
    Repeated rows count as one document and change alike. Only built-in
    functions run, so no text leaves the JVM.
    """
    marks = repeated_lines(docs, run_lines, run_words).withColumnRenamed("key", "_key")
    rows = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("_key"))
    left = F.array_join(F.zip_with(F.split("row.text", "\n"), _flags(F.col("repeated")), lambda x, gone: F.when(gone, None).otherwise(x)), "\n")
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(left)
    return (rows.join(marks, "_key", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*"))
