"""How far the sources of a corpus differ in the words they use.

Terms are found in the bytes of whole columns of text: everything that is no part
of a term becomes a space, and the rest is cut at the spaces. Each batch of texts
counts its terms before any of them is moved.

Shares of terms are whole numbers in billionths, so results do not depend on
the order of any sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza.llm.storage import prepare, written
from cadenza.llm.words import text_bytes

#: Terms are runs of letters A-Z, here in lower case, and of everything beyond
#: ASCII. All other bytes become spaces.
TERM_BYTES = np.array([ord(chr(i).lower()) if i < 128 and chr(i).isalpha() else i if i >= 128 else 32 for i in range(256)], np.uint8)
#: Documents of a language that must hold a term.
LEAST_DOCS = 3
BILLION = 1_000_000_000
#: Shares that one task compares at a time, about.
SHARES_AT_ONCE = 1 << 20


def term_uses(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` of ``docs(text, lang, source)``, several rows for a term that several batches hold.

    ``n`` counts a term's occurrences and ``docs`` the documents that hold it;
    each row of the input is a document.
    """
    prepare(docs.sparkSession)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    schema = StructType.fromDDL("lang string, source string, term string, n long, docs long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            texts = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(TERM_BYTES[data]))
            lists = pc.ascii_split_whitespace(texts)
            terms = lists.flatten().dictionary_encode()
            doc = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            size = max(len(terms.dictionary), 1)
            in_doc, n = np.unique(doc * size + terms.indices.to_numpy(), return_counts=True)
            doc, term = in_doc // size, in_doc % size
            lang, source = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            key = group[doc] * size + term
            order = np.argsort(key, kind="stable")
            begins = np.flatnonzero(np.diff(key[order], prepend=-1))
            first = order[begins]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("lang").take(pa.array(doc[first])), batch.column("source").take(pa.array(doc[first])),
                    terms.dictionary.take(pa.array(term[first])).cast(pa.string()),
                    pa.array(np.add.reduceat(n[order], begins) if len(begins) else n[:0]), pa.array(np.diff(begins, append=len(order))),
                ],
                schema.names,
            )

    # Texts begin and end with an empty piece where no term stands there.
    return docs.select(text("text"), text("lang"), text("source")).mapInArrow(count, schema).where("term <> ''")


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, lang_n, opens``: how often each source, and its language, uses the terms of the language.

    A language's terms are those in at least ``LEAST_DOCS`` of its documents.
    ``opens`` is true in one row of each of them. Null texts, languages and
    sources count as empty.
    """
    # All rows of a term lie together from here on, so it is moved only once.
    uses = term_uses(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    return uses.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), (F.min("source").over(term) == F.col("source")).alias("opens"),
        F.sum("docs").over(term).alias("docs"),
    ).where(F.col("docs") >= LEAST_DOCS).drop("docs")


def _share(n: Column | str, total: str, terms: str) -> Column:
    """``1 + floor(BILLION * (n + 1) / (total + terms))``, exact for any counts."""
    over = F.lit(BILLION).cast("decimal(10,0)") * (n + F.lit(1)).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", over, (F.col(total) + F.col(terms)).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return (ranked.where(F.col("rank") <= most) if most else ranked).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def compare_sources(docs: DataFrame, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart.

    Part ``pair`` ranks the other sources of a language by how far their shares
    of terms lie from this one's, part ``term`` the terms that a source uses
    more than its language does, the first ``top_terms`` of them. A share counts
    each term once more than it occurs, so none is zero; the distance of a share
    p from q is ``(p - q)^2 / q``, rounded down. A source without any term is
    still compared. Repeated rows count each; an empty table gives no rows;
    columns other than ``text``, ``lang`` and ``source`` are left out.
    """
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)
    uses = written(term_counts(docs), "term-counts")
    langs = uses.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("opens").alias("terms"))
    sources = (
        docs.select(name("lang"), name("source")).distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "lang_total", "terms"])
    )
    sources = written(sources.withColumn("unused", F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms"))), "sources")
    shares = uses.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), "total", "terms").alias("p"), _share(F.col("lang_n"), "lang_total", "terms").alias("q")
    )
    shares = written(shares, "term-shares")
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    return _ranked(_source_distances(shares, sources), "pair").unionAll(_ranked(terms, "term", top_terms))


def _source_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for all ordered pairs of sources of a language.

    A language's terms are dealt into blocks. Each block fills a table of terms
    by sources, in which a term that a source lacks has the share of an unused
    one, and compares its columns.
    """
    cells = F.max("terms") * F.count("*")
    blocks = sources.groupBy("lang").agg((F.floor(cells / SHARES_AT_ONCE) + 1).cast("int").alias("blocks"))
    dealt = shares.join(blocks, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "p")
    named = sources.join(blocks, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "unused")

    def compare(terms: pa.Table, names: pa.Table) -> pa.Table:
        source, lang = names.column("source").combine_chunks(), names.column("lang")[0]
        term = terms.column("term").combine_chunks().dictionary_encode()
        unused = names.column("unused").fill_null(1).to_numpy().astype(np.int64)
        share = np.repeat(unused[:, None], len(term.dictionary), axis=1)
        share[pc.index_in(terms.column("source"), source).to_numpy(), term.indices.to_numpy()] = terms.column("p").to_numpy()
        values = np.array([((row - share) ** 2 // share).sum(axis=1) for row in share], np.int64)
        at, other = np.nonzero(~np.eye(len(source), dtype=bool))
        return pa.table({
            "lang": pa.repeat(lang, len(at)), "source": source.take(pa.array(at)),
            "item": source.take(pa.array(other)), "value": pa.array(values[at, other], pa.int64()),
        })

    keys = ("lang", "block")
    parts = dealt.groupBy(*keys).cogroup(named.groupBy(*keys)).applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
