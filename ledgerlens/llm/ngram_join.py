"""Groups of documents that share most of their word n-grams (Jaccard similarity), exact for every pair.

1. Each text becomes a set of shingle hashes. Two linked sets always share one of their few rarest shingles, whatever
   order "rarest" means, as long as it is the same for all. Shingles with a small hash come first here, by how many
   texts have them, so only those need counting. Sets that share such a shingle form a part.
2. Signature trees compare the sets of a part. A part of any size is dealt out in blocks: blocks are compared in themselves
   and with the part's first, which settles large groups of near copies, and then with each other, but only where
   their summed-up signatures allow links between sets that don't belong together yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.signature_trees import build, links
from ledgerlens.llm.storage import kept, scratch_tables
from ledgerlens.llm.words import LOWER, mixed, runs, span_hashes, split_words, window_hashes, within_text

#: Tokens in a block of sets, where each set counts as ``_SET`` more.
BLOCK = 1 << 22
_SET = 1000
_POOLS = 16  # small parts are compared in tasks of this share of a block, so that a few parts still make many tasks
_COUNTED = np.uint64(1 << 62)  # hashes below this are counted: a quarter of all

Store = Callable[[DataFrame], DataFrame]


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in rising order, one text after another, and where each text's begin."""
    words = split_words(texts, translate=LOWER)
    hashes = span_hashes(words.data, words.starts, words.ends)
    counts = np.diff(words.first)
    whole = np.flatnonzero(within_text(words.first, shingle))
    tokens, owners = [window_hashes(hashes, shingle)[whole]], [words.text_of()[whole]]
    for length in range(1, shingle):  # texts too short for a shingle are one themselves
        short = np.flatnonzero(counts == length)
        tokens.append(window_hashes(hashes, length)[words.first[short]])
        owners.append(short)
    token, owner = np.concatenate(tokens), np.concatenate(owners)
    order = np.lexsort((token, owner))
    token, owner = token[order], owner[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
    return token[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _set_ids(tokens: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A 64-bit name for each set, equal for equal sets; null for empty ones."""
    total = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mixed(tokens), out=total[1:])
    sizes = np.diff(starts)
    return pa.array(mixed(total[starts[1:]] - total[starts[:-1]] + sizes.astype(np.uint64)).view(np.int64), mask=sizes == 0)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))


def _marked(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Each row's ``set_id`` and size, the tokens that may be among its rarest, and by how many these are too many."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                tokens, starts = shingle_sets(run.column("text"), shingle)
                sizes = np.diff(starts)
                counted = np.diff(np.append(0, np.cumsum(tokens < _COUNTED))[starts])
                needed = np.where(sizes > 0, sizes + percent * sizes // -100 + 1, 0)
                sent = np.maximum(counted, needed)
                ends = np.append(0, np.cumsum(sent))
                places = np.arange(ends[-1]) + np.repeat(starts[:-1] - ends[:-1], sent)
                yield pa.record_batch([run.column("doc_id"), pa.array(sizes), _set_ids(tokens, starts), pa.array(counted - needed), _lists(tokens[places], ends)],
                                      ["doc_id", "n_shingles", "set_id", "surplus", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n_shingles long, set_id long, surplus long, tokens array<long>")


def _parts(marked: DataFrame, store: Store) -> DataFrame:
    """``set_id`` and ``part`` of all sets that share one of their rarest tokens with another set."""
    tokens = marked.select("set_id", "surplus", F.explode("tokens").alias("token"))
    several = F.min("set_id") < F.max("set_id")
    shared = store(tokens.groupBy("token").agg(F.count("*").alias("texts"), several.alias("several")).where("several").drop("several"))
    # Tokens that only one set has are its rarest. Of the others, the most common ones are left out.
    commonest = F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("texts"), F.desc("token")))
    rarest = store(tokens.join(shared, "token").distinct().withColumn("place", commonest).where("place > surplus").select("set_id", "token"))
    first = store(rarest.groupBy("token").agg(F.min("set_id").alias("b"), several.alias("several")).where("several").drop("several"))
    parts = connected_components(rarest.join(first, "token").select(F.col("set_id").alias("a"), "b")).toDF("set_id", "part")
    return parts.union(parts.select("part", "part").distinct())  # the set that names a part isn't listed as its member


def _members(docs: DataFrame, marked: DataFrame, parts: DataFrame, shingle: int) -> DataFrame:
    """All tokens of the sets that are in a part, read from the text of one document each."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                tokens, starts = shingle_sets(run.column("text"), shingle)
                yield pa.record_batch([_set_ids(tokens, starts), _lists(tokens, starts)], ["set_id", "tokens"])

    readers = marked.join(parts, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(readers, "doc_id", "left_semi").select("text")
    sets = texts.mapInArrow(work, "set_id long, tokens array<long>").groupBy("set_id").agg(F.first("tokens").alias("tokens"))
    return sets.join(parts, "set_id").withColumn("weight", F.size("tokens") + _SET)


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows' order by their smallest token, which brings near copies together, and their tokens in that order."""
    lists = table.column("tokens").combine_chunks()
    starts = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    tokens = lists.flatten().to_numpy().view(np.uint64)
    order = np.argsort(tokens[starts[:-1]], kind="stable")
    sizes = np.diff(starts)[order]
    ends = np.append(0, np.cumsum(sizes))
    return order, tokens[np.arange(len(tokens)) + np.repeat(starts[:-1][order] - ends[:-1], sizes)], ends


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each ``task``: ``set_id``, ``tokens``, ``known`` (equal for sets that belong together) and ``side``."""

    def work(table: pa.Table) -> pa.Table:
        order, tokens, starts = _unpack(table)
        names, known, sides = (table.column(x).to_numpy()[order] for x in ("set_id", "known", "side"))
        found = names[links(tokens, starts, known, sides, percent)]
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return rows.select("task", "set_id", "known", "side", "tokens").groupBy("task").applyInArrow(work, "a long, b long")


def _summaries(blocks: DataFrame) -> DataFrame:
    """One row per block of a part: its signature, the sizes of its sets, and the group that all its sets belong to, if there is one."""

    def work(table: pa.Table) -> pa.Table:
        _, tokens, starts = _unpack(table)
        top = build(tokens, starts, np.full(len(table), 3))[-1]
        known = table.column("known").to_numpy()
        return pa.table({"part": table.column("part")[:1], "block": table.column("block")[:1], "bits": pa.array([top.bits[0].view(np.int64)]),
                         "smallest": top.smallest, "largest": top.largest, "slack": top.slack,
                         "only": pa.array([int(known[0]) if (known == known[0]).all() else None], pa.int64())})

    return blocks.select("part", "block", "known", "tokens").groupBy("part", "block").applyInArrow(
        work, "part long, block long, bits array<long>, smallest long, largest long, slack long, only long")


def _block_pairs(summaries: DataFrame, percent: int) -> DataFrame:
    """Blocks of a part that may hold links between sets that don't belong together yet, a block with itself included."""
    shared = "aggregate(zip_with(x.bits, y.bits, (p, q) -> bit_count(p & q)), 0, (s, v) -> s + v)"
    common = f"least(x.largest, y.largest, {shared} + least(x.slack, y.slack))"
    return (summaries.alias("x").join(summaries.alias("y"), F.expr("x.part = y.part AND x.block <= y.block"))
            .where("NOT (x.only <=> y.only AND x.only IS NOT NULL)")
            .where(f"{100 + percent} * {common} >= {percent} * (x.smallest + y.smallest)")
            .selectExpr("x.part", "x.block AS one", "y.block AS other", "xxhash64(x.part, x.block, y.block) AS task"))


def _links(members: DataFrame, store: Store, percent: int, limit: int) -> DataFrame:
    """Links that join all sets that belong together, from blocks of about ``limit`` tokens."""
    weights = members.groupBy("part").agg(F.ceil(F.sum("weight") / limit).alias("blocks"), F.sum("weight").alias("weight"))
    weights = store(weights)
    pools = _POOLS * (weights.agg(F.sum("weight")).first()[0] or 0) // limit + 1
    blocks = store(members.join(weights.select("part", "blocks"), "part").withColumn("block", F.expr("pmod(set_id, blocks)")))
    # Many small parts are compared in one task. Their trees part at the top.
    found = [store(_compare(blocks.select("set_id", "tokens", F.col("set_id").alias("known"), F.lit(3).alias("side"),
                                          F.pmod(F.xxhash64("part", "block"), F.lit(pools)).alias("task")), percent))]
    large = blocks.where("blocks > 1")
    if large.isEmpty():
        return found[0]

    def known() -> DataFrame:
        groups = connected_components(reduce(DataFrame.union, found)).toDF("set_id", "group")
        return store(large.join(groups, "set_id", "left").withColumn("known", F.coalesce("group", "set_id")).drop("group"))

    to_first = F.when(F.col("block") == 0, F.expr("sequence(1, blocks - 1)")).otherwise(F.array("block"))
    found.append(store(_compare(known().select("*", F.explode(to_first).alias("with")).select(
        "set_id", "known", "tokens", F.when(F.col("block") == 0, 1).otherwise(2).alias("side"), F.xxhash64("part", "with").alias("task")), percent)))

    # Blocks are dealt anew: groups of a block's size get their own, so that most blocks hold one group only.
    grouped = known()
    sizes = grouped.groupBy("part", "known").agg(F.sum("weight").alias("of_group"))
    sizes = sizes.withColumn("own", F.col("of_group") >= limit).withColumn("rest", F.sum(F.expr("if(own, 0, of_group)")).over(Window.partitionBy("part")))
    dealt = store(grouped.join(store(sizes), ["part", "known"]).withColumn("block", F.expr(
        f"if(own, xxhash64(known, pmod(set_id, ceil(of_group / {limit}))), pmod(xxhash64(known), ceil(rest / {limit})))")))
    pairs = store(_block_pairs(_summaries(dealt), percent))
    sides = pairs.selectExpr("part", "task", "one AS block", "if(one = other, 3, 1) AS side").union(
        pairs.where("one <> other").selectExpr("part", "task", "other", "2"))
    found.append(store(_compare(dealt.join(store(sides), ["part", "block"]), percent)))
    return reduce(DataFrame.union, found)


def similar_groups(docs: DataFrame, shingle: int = 4, percent: int = 85, block: int = BLOCK) -> DataFrame:
    """Group documents whose sets of word shingles are linked, directly or through others.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        shingle: words per shingle. Words are separated by ASCII white space, and A-Z count as a-z.
        percent: two sets are linked if at least this share of their distinct shingles is in both.
        block: tokens that one task compares at once, about.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the smallest ``doc_id`` of the group.
        A text of fewer words than a shingle is one shingle. Null texts and those without words have none and are
        linked with nothing. Rows with a null ``doc_id`` are in the group of equal sets, and in none if there isn't any.
    """
    with scratch_tables(docs.sparkSession, "similar_groups") as store:
        marked = store(_marked(docs, shingle, percent))
        rows = marked.select("doc_id", "n_shingles", "set_id")
        parts = _parts(marked, store)
        linked = connected_components(_links(store(_members(docs, rows, parts, shingle)), store, percent, block)).toDF("set_id", "group")
        named = store(rows.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first"))
                      .join(linked, "set_id", "left").withColumn("group", F.coalesce("group", "set_id")))
        groups = named.groupBy("group").agg(F.min("first").alias("component_id"))
        names = store(named.join(groups, "group").select("set_id", "component_id"))
        empty = rows.where("set_id IS NULL").withColumn("component_id", F.col("doc_id"))
        return kept(rows.join(names, "set_id").union(empty.select("set_id", "doc_id", "n_shingles", "component_id")).drop("set_id"))
