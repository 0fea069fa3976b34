"""Removal of lines that repeat, exactly or but for one word, across documents.

A deletion neighbourhood over words: each line gives a hashed key for itself
and for itself without each of its words. Two lines within one inserted,
deleted or replaced word of each other share a key. All steps are DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.storage import marked, written

#: Lines of fewer words repeat only when they are equal.
LEAST_WORDS = 8


def _line_key(line: Column) -> list[Column]:
    """128 bits of hash that stand for a line's text."""
    return [F.xxhash64(line).alias("k1"), F.xxhash64(F.lit(1), line).alias("k2")]


def _half_keys(line: Column, words: Column) -> Column:
    """What two lines within one word of each other surely share: the first or
    last half of the words of the shorter one. They only preselect, so 32 bits do."""
    halves = []
    for of_shorter in (words, words - 1):
        half = F.floor((of_shorter - 1) / 2).cast("int")
        halves += [
            F.hash(F.lit(0), of_shorter, F.call_function("substring_index", line, F.lit(" "), half)),
            F.hash(F.lit(1), of_shorter, F.call_function("substring_index", line, F.lit(" "), -half)),
        ]
    return F.when(words >= LEAST_WORDS, F.array(*halves))


def _on_lines(text: Column | str, pick) -> Column:
    """``pick(lines)`` of a text's lines, which are split once however often it refers to them."""
    return F.get(F.transform(F.array(F.split(text, "\n")), pick), F.lit(0))


def _within_one_word(a: Column, b: Column) -> Column:
    """Whether one insertion, deletion or replacement turns one word list into the other."""
    longer, shorter = F.when(F.size(a) >= F.size(b), a).otherwise(b), F.when(F.size(a) >= F.size(b), b).otherwise(a)
    differs = F.zip_with(longer, shorter, lambda x, y: ~x.eqNullSafe(y))
    same = F.array_position(differs, F.lit(True)) - 1
    left = F.size(longer) - same - 1
    rest = lambda words, n: F.slice(words, (same + 2 - n).cast("int"), F.greatest(left, F.lit(0)).cast("int"))
    return F.when(same < 0, True).otherwise(
        (F.size(longer) - F.size(shorter) <= 1) & (rest(longer, 0) == rest(shorter, F.size(longer) - F.size(shorter)))
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, doc_hash, line_no)`` of the lines to remove from ``docs(doc_id, text)``.

    A line goes if an equal one, or one within a word of it, stands earlier: in
    a document of a smaller id or further up in the same one. Blank lines are
    never repeats. Rows that are equal in id and text count as one document.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("doc_hash"), "text").where("text is not null")
    lines = (
        texts.select("doc_id", "doc_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where("trim(line) <> ''")
        .withColumn("words", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    )
    halves = _half_keys(F.col("line"), F.col("words"))
    places = written(lines.select(*_line_key(F.col("line")), "doc_id", "doc_hash", "line_no", halves.alias("halves")), "line-places")
    # Numbered in the order of their first places, so the smallest number is the earliest line.
    distinct = written(
        places.select("k1", "k2", *(F.get("halves", F.lit(i)).alias(f"h{i}") for i in range(4)), F.struct("doc_id", "doc_hash", "line_no").alias("place"))
        .groupBy("k1", "k2", "h0", "h1", "h2", "h3")
        .agg(F.min("place").alias("first"))
        .orderBy("first")
        .withColumn("line", F.monotonically_increasing_id()),
        "distinct-lines",
    )
    half = distinct.where("h0 is not null").select("line", F.explode(F.array_distinct(F.array("h0", "h1", "h2", "h3"))).alias("half"))
    shared = half.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    paired = half.join(shared, "half").select("line").distinct()

    wanted = (
        distinct.join(paired, "line")
        .groupBy(F.col("first.doc_id").alias("id"), F.col("first.doc_hash").alias("hash"))
        .agg(F.collect_list(F.struct(F.col("first.line_no").alias("line_no"), "line")).alias("wanted"))
    )
    paired_texts = marked(texts, F.col("doc_hash"), wanted.select("hash")).where("may_match")
    near = written(
        paired_texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("doc_hash") == F.col("hash")))
        .select(F.explode(_on_lines("text", lambda all_lines: F.transform("wanted", lambda w: F.struct(w["line"], F.get(all_lines, w["line_no"]).alias("text"))))).alias("w"))
        .select("w.line", "w.text")
        .distinct()
        .select("line", F.split("text", " ").alias("line_words")),
        "paired-lines",
    )
    gone = distinct.join(_with_earlier_neighbour(near), "line", "left").select("k1", "k2", "first", F.coalesce("near", F.lit(False)).alias("near"))
    place = F.struct("doc_id", "doc_hash", "line_no")
    return (
        places.select("k1", "k2", "doc_id", "doc_hash", "line_no")
        .join(gone, ["k1", "k2"])
        .where(F.col("near") | ~place.eqNullSafe(F.col("first")))
        .select("doc_id", "doc_hash", "line_no")
    )


def _with_earlier_neighbour(near: DataFrame) -> DataFrame:
    """``(line, near)`` for the lines of ``near(line, line_words)`` with an earlier one within a word.

    Lines that share a key are not paired with each other: each meets only the
    earliest one of its key.
    """
    line = Window.partitionBy("line")
    so_far = line.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = near.select("line", F.size("line_words").alias("n"), F.posexplode("line_words").alias("i", "word")).select(
        "line", "n", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("moved")
    )
    summed = hashed.select(
        "line", "n", "i", "here",
        F.bit_xor("here").over(line).alias("whole"),
        F.bit_xor("here").over(so_far).alias("up_to"),
        F.bit_xor("moved").over(line).bitwiseXOR(F.bit_xor("moved").over(so_far)).alias("after"),
    )
    # Without word i: lines that only differ there agree on the first key, and a
    # line that lacks the word has the second one as a whole.
    replaced = F.struct(F.xxhash64("n", "i", F.col("whole").bitwiseXOR(F.col("here"))).alias("key"), F.lit(0).alias("role"))
    shorter = F.col("up_to").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("after"))
    deleted = F.struct(F.xxhash64(F.col("n") - 1, shorter).alias("key"), F.lit(1).alias("role"))
    whole = F.struct(F.xxhash64("n", "whole").alias("key"), F.lit(2).alias("role"))
    variants = F.when(F.col("i") == 0, F.array(replaced, deleted, whole)).otherwise(F.array(replaced, deleted))
    keys = written(summed.select("line", F.explode(variants).alias("v")).select("line", "v.key", "v.role"), "line-variants")
    first_of = lambda role: F.min(F.when(F.col("role") == role, F.col("line")))
    earliest = (
        keys.groupBy("key")
        .agg(F.min("line").alias("low"), F.max("line").alias("high"), *(first_of(r).alias(f"first{r}") for r in range(3)))
        .where("low < high")
        .drop("low", "high")
    )
    keeper = F.when(F.col("role") == 0, F.col("first0")).when(F.col("role") == 1, F.col("first2")).otherwise(F.col("first1"))
    found = keys.join(earliest, "key").select("line", keeper.alias("keeper")).where("keeper < line").distinct()
    return (
        found.join(near, "line")
        .join(near.select(F.col("line").alias("keeper"), F.col("line_words").alias("keeper_words")), "keeper")
        .where(_within_one_word(F.col("line_words"), F.col("keeper_words")))
        .select("line", F.lit(True).alias("near"))
        .distinct()
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; all rows and columns stay.

    A document that only repeats others keeps an empty text; a null text stays
    null. See :func:`repeated_lines` for what repeats.
    """
    gone = written(repeated_lines(docs).groupBy("doc_id", "doc_hash").agg(F.collect_set("line_no").alias("numbers")), "repeated-lines")
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("hash"))
    packed = marked(packed, F.col("hash"), gone.select(F.col("doc_hash").alias("hash")))
    left = lambda all_lines: F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "numbers")
    kept = _on_lines("doc.text", lambda all_lines: F.transform(left(all_lines), lambda i: F.get(all_lines, i)))
    text = F.when(F.col("numbers").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    changed = packed.where("may_match").join(gone, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("doc_hash")), "left")
    return changed.select(*(text if name == "text" else F.col(f"doc.`{name}`") for name in docs.columns)).unionAll(
        packed.where("not may_match").select("doc.*")
    )
