"""Ranks documents for queries by the terms they share, with an index stratified by length.

The score of a document grows with how often it holds a query's terms and with how
rare these are, and falls with the document's length. Length acts only through one
whole number m, so documents of equal m form a stratum in which a term's share of the score, its
*impact*, depends on the term's frequency in the document alone.

The index has a row per block of documents. In it, documents stand in order of length,
and postings in order of length and frequency, so one impact is computed for all postings
of a stratum with the same frequency. A search bounds what each stratum can score for each query,
visits the most promising strata first, and leaves out those that can no longer change a
query's best documents. Every task ranks its own blocks; Spark merges the short lists.

All arithmetic is on whole numbers below 2**53, so results don't depend on the order of sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_analytics.llm.words import hashed_words, stored

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Postings in one block of the index, unless one text group alone has more.
BLOCK_POSTINGS = 1_500_000
#: Queries searched together have at most so many distinct terms, unless one alone has more.
SEARCH_TERMS = 8192
SEARCH_QUERIES = 512
#: Documents scored in one step.
STEP_DOCUMENTS = 512
#: Stands for a null document id, which comes after all others.
NO_ID = np.iinfo(np.int64).max

INDEX_SCHEMA = (
    "documents long, total_terms long, doc_ids binary, lengths binary, terms binary, term_documents binary, "
    "posting_terms binary, posting_documents binary, group_tf binary, group_sizes binary"
)


def normaliser(length: np.ndarray, documents: int, total_terms: int) -> np.ndarray:
    """The whole number m through which a document's length lowers its score; about 100 for an average one."""
    return 25 + 75 * length * documents // total_terms


def _block(doc_ids: list, lengths: list, docs: list, terms: list, tfs: list) -> dict[str, object]:
    """One row of the index from the parts of several groups of texts."""
    ids, length = np.concatenate(doc_ids), np.concatenate(lengths)
    doc, term, tf = np.concatenate(docs), np.concatenate(terms), np.concatenate(tfs)
    order = np.lexsort((ids, length))
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    vocabulary, number, holders = np.unique(term, return_inverse=True, return_counts=True)
    by_tf = np.lexsort((tf, length[doc]))
    doc, number, tf = doc[by_tf], number[by_tf], tf[by_tf]
    n = length[doc]
    begins = np.flatnonzero(np.r_[True, (n[1:] != n[:-1]) | (tf[1:] != tf[:-1])])
    return {
        "documents": len(ids), "total_terms": int(length.sum()),
        "doc_ids": ids[order].tobytes(), "lengths": length[order].tobytes(),
        "terms": vocabulary.tobytes(), "term_documents": holders.astype(np.int64).tobytes(),
        "posting_terms": number.astype(np.int32).tobytes(), "posting_documents": place[doc].tobytes(),
        "group_tf": tf[begins].tobytes(), "group_sizes": np.diff(np.r_[begins, len(tf)]).tobytes(),
    }


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: tuple[list, ...] = ([], [], [], [], [])
    documents = postings = 0

    def finish() -> pa.RecordBatch:
        row = _block(*parts)
        for part in parts:
            part.clear()
        return pa.RecordBatch.from_pylist([row])

    for batch in batches:
        ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
        for words in hashed_words(batch.column(1), lower=True, in_word=IN_TERM):
            length = np.diff(words.edges)
            holds = length > 0
            if not holds.any():
                continue
            row = (np.cumsum(holds) - 1)[words.of_rows()]
            order = np.lexsort((words.hashes, row))
            row, term = row[order], words.hashes[order]
            begins = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])])
            new = (
                ids[words.first:words.first + len(length)][holds], length[holds].astype(np.int64),
                row[begins] + documents, term[begins], np.diff(np.r_[begins, len(term)]),
            )
            for part, values in zip(parts, new):
                part.append(values)
            documents += len(new[0])
            postings += len(begins)
            if postings >= BLOCK_POSTINGS:
                yield finish()
                documents = postings = 0
    if documents:
        yield finish()


def build_index(docs: DataFrame) -> DataFrame:
    """Index the whole texts of ``docs`` (``doc_id`` integer, ``text``) and store the index.

    Texts without a term, null and empty ones among them, have no entry. Each row counts as a document,
    repeated ones too.
    """
    ids_and_texts = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(ids_and_texts.mapInArrow(_index_blocks, INDEX_SCHEMA), "term-index")


def _array(column: pa.Array, row: int, dtype) -> np.ndarray:
    return np.frombuffer(column[row].as_py(), dtype)


def _term_documents(vocabulary: np.ndarray):
    """Counts the documents that hold each term of a sorted ``vocabulary``, block by block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                terms, holders = _array(batch.column(0), row, np.uint64), _array(batch.column(1), row, np.int64)
                at = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
                total += np.where(terms[at] == vocabulary, holders[at], 0)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "documents"])

    return count


class _Best:
    """The ``k`` best documents of each query so far: highest score first, then lowest id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query = np.empty(0, np.int64)
        self.score = np.empty(0)
        self.doc = np.empty(0, np.int64)
        self.least = np.ones(queries)  # a score below this can't enter

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = np.r_[self.query, query], np.r_[self.score, score], np.r_[self.doc, doc]
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        begins = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.empty(0, int)
        rank = np.arange(len(query)) - np.repeat(begins, np.diff(np.r_[begins, len(query)]))
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
        kept = rank < self.k
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]


def _rank_blocks(vocabulary: np.ndarray, weights: np.ndarray, documents: int, total_terms: int, k: int):
    """Finds the best documents of each query in the blocks of one task.

    ``weights`` has a row per query and a column per term of the sorted ``vocabulary``.
    """

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(weights), k)
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, terms, posting_terms, posting_docs, group_tf, group_sizes = (
                    _array(batch.column(i), row, t)
                    for i, t in enumerate((np.int64, np.int64, np.uint64, np.int32, np.int32, np.int64, np.int64)))
                m = normaliser(lengths, documents, total_terms)
                begins = np.flatnonzero(np.r_[True, m[1:] != m[:-1]])  # of each stratum
                stratum = np.cumsum(np.r_[False, m[1:] != m[:-1]])
                # one impact for all postings of a length that have the same frequency
                first = posting_docs[np.cumsum(group_sizes) - group_sizes]
                impact = np.repeat(1_000_000_000 * group_tf // (1000 * group_tf + 8 * m[first]), group_sizes)
                at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                asked = np.where(vocabulary[at] == terms, at, -1)[posting_terms]
                use = asked >= 0
                term, doc, impact = asked[use], posting_docs[use], impact[use].astype(float)
                order = np.argsort(doc, kind="stable")
                term, doc, impact = term[order], doc[order], impact[order]
                edges = np.searchsorted(doc, np.r_[begins, len(doc_ids)])
                sizes = np.diff(np.r_[begins, len(doc_ids)])

                bounds = np.empty((len(weights), len(begins)))
                for some in range(0, len(begins), STEP_DOCUMENTS):
                    stop = min(some + STEP_DOCUMENTS, len(begins))
                    part = slice(edges[some], edges[stop])
                    highest = np.zeros((len(vocabulary), stop - some))
                    np.maximum.at(highest, (term[part], stratum[doc[part]] - some), impact[part])
                    bounds[:, some:stop] = weights @ highest

                visits = np.argsort(-bounds.max(axis=0), kind="stable")
                steps = np.cumsum(sizes[visits]) // STEP_DOCUMENTS
                for visit in np.split(visits, np.flatnonzero(np.diff(steps)) + 1):
                    active = np.flatnonzero((bounds[:, visit] >= best.least[:, None]).any(axis=1))
                    if not len(active):
                        continue
                    members = np.concatenate([np.arange(begins[s], begins[s] + sizes[s]) for s in visit])
                    for some in range(0, len(members), STEP_DOCUMENTS):
                        chosen = members[some:some + STEP_DOCUMENTS]
                        column = np.full(len(doc_ids), -1)
                        column[chosen] = np.arange(len(chosen))
                        postings = np.concatenate([np.arange(edges[s], edges[s + 1]) for s in visit])
                        postings = postings[column[doc[postings]] >= 0]
                        impacts = np.zeros((len(vocabulary), len(chosen)))
                        impacts[term[postings], column[doc[postings]]] = impact[postings]
                        scores = weights[active] @ impacts
                        least = best.least[active]
                        if len(chosen) > k:
                            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
                        query, found = np.nonzero(scores >= least[:, None])
                        best.add(active[query], scores[query, found], doc_ids[chosen[found]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.query), pa.array(best.doc), pa.array(best.score.astype(np.int64))], ["query", "doc_id", "score"])

    return rank


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [words.hashes[a:b].tobytes()
                 for words in hashed_words(batch.column(1), lower=True, in_word=IN_TERM)
                 for a, b in zip(words.edges[:-1], words.edges[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.binary())], ["item_id", "terms"])


def _query_groups(items: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Queries with their terms, in groups of a bounded number of distinct terms."""
    group: list[tuple[int | None, np.ndarray]] = []
    distinct: set[int] = set()
    for item_id, packed in items.toLocalIterator():
        terms = np.frombuffer(packed, np.uint64)
        new = distinct.union(terms.tolist())
        if group and (len(new) > SEARCH_TERMS or len(group) == SEARCH_QUERIES):
            yield group
            group, new = [], set(terms.tolist())
        group.append((item_id, terms))
        distinct = new
    if group:
        yield group


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query of ``items`` (``item_id`` integer, ``text``).

    A term's weight is ``floor(1000 * ln((2N + 2) / (2 df + 1)))`` for N documents of which df hold it; its
    impact in a document that holds it tf times is ``10**9 tf // (1000 tf + 8 m)``. A score sums weight times
    impact over the query's terms, repeats included. Only scores above 0 count; equal scores rank by document id.

    Returns ``item_id, rank, doc_id, score``. Queries without terms find nothing, equal rows of ``items`` count
    once, and different texts under one id are ranked apart. Queries are searched in groups of bounded size, each in one
    pass over the index; only terms and counts of one group are ever in the driver.
    """
    spark = index.sparkSession
    totals = index.agg(F.sum("documents"), F.sum("total_terms")).first()
    documents, total_terms = totals[0] or 0, totals[1] or 0
    packed = items.select(F.col("item_id").cast("long"), "text").distinct().mapInArrow(_query_terms, "item_id long, terms binary")
    found = None
    for group in _query_groups(packed.where(F.octet_length("terms") > 0)) if documents else ():
        vocabulary = np.unique(np.concatenate([terms for _, terms in group]))
        counts = (
            index.select("terms", "term_documents").mapInArrow(_term_documents(vocabulary), "term long, documents long")
            .groupBy("term").agg(F.sum("documents").alias("documents")).collect()
        )
        weight = np.zeros(len(vocabulary))
        for term, holders in counts:
            weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
        weights = np.zeros((len(group), len(vocabulary)))
        for query, (_, terms) in enumerate(group):
            np.add.at(weights[query], np.searchsorted(vocabulary, terms), 1)
        weights *= weight
        ranked = index.select(
            "doc_ids", "lengths", "terms", "posting_terms", "posting_documents", "group_tf", "group_sizes",
        ).mapInArrow(_rank_blocks(vocabulary, weights, documents, total_terms, k), "query long, doc_id long, score long")
        names = spark.createDataFrame([(query, item_id) for query, (item_id, _) in enumerate(group)], "query long, item_id long")
        best_first = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        top = ranked.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        top = stored(top.join(F.broadcast(names), "query"), "ranked-documents")
        found = top if found is None else found.unionByName(top)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")
