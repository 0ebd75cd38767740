"""Find the documents that match a query best, by the words they share.

Documents are read once; of each, only the words that some query has are kept. They
are then searched in blocks. A block has a list for every word, with the documents to
whose score it adds most in front. The lists are read from the front only, a stretch at a
time. What has been read of a document is the least its score can be; what its
unread lists can still add at most gives an upper limit. Reading goes on until no
other document can come among the best, and these have their final scores. The best
of all blocks are then ranked together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagflow.llm.decontamination import words_of
from tagflow.llm.graph import cut_lineage
from tagflow.shipping import ship_by_value

ship_by_value(__name__)

#: Queries are searched together up to this many bytes of text, which bounds what every executor gets.
QUERY_BYTES = 32_000_000
#: Documents and list entries that a block holds at most (a single document may have more).
BLOCK_DOCS, BLOCK_ENTRIES = 20_000, 4_000_000
#: With each stretch, lists are read down to entries of this share of those before.
NEXT_SHARE = 0.3


def best_of_block(lists: Sequence[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest scores above 0, and these scores; of equal ones the smaller ids.

    Each list has documents (numbers into ``ids``) and what it adds to their scores, falling.
    """
    lists = [x for x in lists if len(x[0]) and x[1][0] > 0]
    least = np.zeros(len(ids), np.int64)
    read = np.zeros((len(lists), len(ids)), bool)
    at = [0] * len(lists)
    left = np.array([x[1][0] for x in lists], np.int64)  # what each list can add to a document not read in it yet
    open_to_all, rivals, down_to = True, np.zeros(0, np.int64), left.max(initial=0)
    while left.any():
        down_to = int(down_to * NEXT_SHARE)
        for n, (docs, adds) in enumerate(lists):
            if left[n] <= down_to and down_to:
                continue
            end = int(np.searchsorted(-adds, -down_to, "left")) if down_to else len(docs)
            new, gain = docs[at[n]:end], adds[at[n]:end]
            if not open_to_all:
                wanted = is_rival[new]
                new, gain = new[wanted], gain[wanted]
            least[new] += gain
            read[n, new] = True
            at[n], left[n] = end, adds[end] if end < len(docs) else 0
        if open_to_all:
            if len(least) > k:
                bar = np.partition(least, -k)[-k]
                if bar <= left.sum():
                    continue  # a document that hasn't been read at all could still come in
                rivals = np.flatnonzero(least + left.sum() >= bar)
            else:
                rivals = np.arange(len(ids))
            open_to_all = False
        elif len(rivals) > k:
            bar = np.partition(least[rivals], -k)[-k]
        else:
            bar = 0
        may_add = left @ ~read[:, rivals]
        rivals, may_add = (x[least[rivals] + may_add >= (bar if len(ids) > k else 0)] for x in (rivals, may_add))
        if not may_add.any():
            break  # every rival has its final score
        is_rival = np.zeros(len(ids), bool)
        is_rival[rivals] = True
    found = np.flatnonzero(least > 0) if open_to_all else rivals[least[rivals] > 0]
    found = found[np.lexsort((ids[found], -least[found]))][:k]
    return found, least[found]


def _counted(vocabulary):
    """Number of words of each text, and how often it has each word of the vocabulary."""

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                own = Counter(words)
                held = own.keys() & known.keys()
                rows.append((len(words), [known[w] for w in held], [own[w] for w in held]))
            yield pd.DataFrame(rows, columns=["n", "words", "times"])

    return counted


def _searched(shared, k: int):
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[list[pd.DataFrame]]:
        waiting, docs, entries = [], 0, 0
        for batch in batches:
            sizes = np.array([len(w) for w in batch["words"]], np.int64)
            cuts, start = np.cumsum(sizes), 0
            while start < len(batch):
                before = cuts[start - 1] if start else 0
                end = int(np.searchsorted(cuts, before + BLOCK_ENTRIES - entries, "right"))
                end = min(max(end, start + (not docs)), start + BLOCK_DOCS - docs, len(batch))
                if end > start:
                    waiting.append(batch.iloc[start:end])
                    docs, entries = docs + end - start, entries + int(cuts[end - 1] - before)
                if end < len(batch):
                    yield waiting
                    waiting, docs, entries = [], 0, 0
                start = end
        if waiting:
            yield waiting

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, queries, n_docs, n_words = shared.value
        for parts in blocks(batches):
            block = pd.concat(parts)
            ids = block["doc_id"].to_numpy(np.int64)
            sizes = [len(w) for w in block["words"]]
            doc = np.repeat(np.arange(len(ids)), sizes)
            word, times = (np.concatenate([*block[c], np.zeros(0, np.int32)]).astype(np.int64) for c in ("words", "times"))
            length = 100 - 50 + 50 * block["n"].to_numpy(np.int64) * n_docs // max(n_words, 1)
            adds = weights[word] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
            order = np.lexsort((-adds, word))
            doc, word, adds = doc[order], word[order], adds[order]
            ends = np.searchsorted(word, np.arange(len(weights) + 1))
            for number, words in queries:
                found, scores = best_of_block([(doc[ends[w]:ends[w + 1]], adds[ends[w]:ends[w + 1]]) for w in words], ids, k)
                yield pd.DataFrame({"query": np.full(len(found), number, np.int32), "doc_id": ids[found], "score": scores})

    return searched


def _search_part(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``search`` for queries that fit into memory."""
    spark = docs.sparkSession
    texts = queries.groupBy("item_id").agg(F.collect_set("text").alias("texts")).collect()
    own = [sorted(set().union(*(words_of(t) for t in r["texts"]))) for r in texts]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*own)))}
    count = F.pandas_udf(_counted(spark.sparkContext.broadcast(vocabulary)), "n long, words array<int>, times array<int>")
    read = cut_lineage(docs.select("doc_id", count(F.col("text")).alias("c")).select("doc_id", "c.*").where("n > 0"))

    n_docs, n_words = read.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = {r["word"]: r["count"] for r in read.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    shared = spark.sparkContext.broadcast((weights, [(i, [vocabulary[w] for w in words]) for i, words in enumerate(own)], n_docs, n_words))
    found = read.where("doc_id is not null and size(words) > 0").mapInPandas(_searched(shared, k), "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(texts)], f"number int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), F.col("query") == F.col("number")).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of ``docs`` (``doc_id``, ``text``) for each query (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower
    case. A query's word adds more the fewer documents have it, the more often the document
    has it and the shorter the document is. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``; of equal scores the smaller id comes first, and documents without any of a
    query's words are left out. Rows that repeat an ``item_id`` are one query with the words
    of all of them. Documents without an id count in the statistics but aren't listed;
    rows that repeat an id are listed each. Null texts have no words.
    """
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_parts = 1 + size // QUERY_BYTES
    part = F.pmod(F.xxhash64("item_id"), F.lit(n_parts))
    return reduce(DataFrame.union, [_search_part(docs, queries.where(part == n), k) for n in range(n_parts)])


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
