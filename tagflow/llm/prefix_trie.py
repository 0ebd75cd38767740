"""Conversations as a tree of shared openings.

Conversations that begin with the same turns share their work in training or serving
up to the turn where they part. This module finds all shared openings. Equal
conversations are first collapsed into one sequence with their number. Sequences that
another one continues are told from the leaves by an anti-join. Then every opening
of every sequence is counted with the sequence's number of conversations.

An opening is known by its length and two 64-bit sums (exclusive or) over hashes of
its turns with their places, so it can be followed from turn to turn without being copied.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.graph import cut_lineage
from tagflow.llm.running import with_running
from tagflow.shipping import ship_by_value

ship_by_value(__name__)

#: Turn numbers in a block; longer conversations are spread over several tasks.
BLOCK = 1024
#: Conversation ids from the same range of this size are listed in one row.
IDS_PER_PART = 4096
#: Nodes with more than this share of all nodes as children, of which there are fewer than 1000, are sent to every executor.
MOST_HOT = 1000
NODE = ["depth", "key_a", "key_b"]


class ConversationTree(NamedTuple):
    """``nodes``: a row for each distinct opening. ``ends``: the conversations that end at a node, in parts.

    ``nodes`` has ``depth`` (its number of turns; the root has none), ``conv_id`` (the smallest of
    the conversations that begin with it, whose turn ``depth`` is the node's own), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes`` (the UTF-8 bytes of text that
    the node and all below it spare by being held once), and the node's key in three columns.
    ``ends`` has that key, ``part`` and ``conv_ids``, both rising.
    """

    nodes: DataFrame
    ends: DataFrame


def with_depth(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``role``, ``text`` and the place ``depth`` of each turn, from 1, in the order of ``turn``.

    Null turns come first, and of equal ones the smaller role and text. Null roles and texts
    are empty. Repeated rows are turns of their own; rows without a ``conv_id`` belong to no
    conversation and are left out.
    """
    empty = F.lit("")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return with_running(rows, "conv_id", F.floor(F.col("turn") / BLOCK), ["turn", "role", "text"], depth=(F.sum, F.lit(1))).drop("turn")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTree:
    """The tree of all openings of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), ordered as by ``with_depth``.

    ``conversations`` may name conversations (``conv_id``) without any turns; these end at the
    root. Without any conversation there are no nodes.
    """
    hashed = with_depth(turns).select("conv_id", "depth", F.octet_length("text").cast("long").alias("n_bytes"), *[
        F.xxhash64("depth", "role", "text", F.lit(seed)).alias(f"own_{seed}") for seed in "ab"])
    rows = cut_lineage(with_running(hashed, "conv_id", F.floor(F.col("depth") / BLOCK), ["depth"],
                                    key_a=(F.bit_xor, F.col("own_a")), key_b=(F.bit_xor, F.col("own_b"))))

    whole = rows.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor("own_a").alias("key_a"), F.bit_xor("own_b").alias("key_b"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(whole, "conv_id", "left_anti")
        whole = whole.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE]))
    whole = cut_lineage(whole)
    sequences = whole.groupBy(*NODE).agg(F.count("*").alias("n_same"), F.min("conv_id").alias("conv_id"))

    # From here on one conversation stands for all that are equal to it.
    chosen = sequences.select("conv_id", "n_same", F.col("depth").alias("length"))
    steps = rows.join(chosen, "conv_id").select("conv_id", "n_same", "length", "n_bytes", *NODE, "own_a", "own_b")
    root = chosen.select("conv_id", "n_same", "length", *[F.lit(0).cast("long").alias(c) for c in ("n_bytes", *NODE, "own_a", "own_b")])
    steps = cut_lineage(steps.union(root))
    leaves = sequences.join(steps.where("depth < length").select(*NODE).distinct(), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = steps.join(leaves, "conv_id", "left")
    nodes = cut_lineage(weighted.groupBy(*NODE).agg(
        F.sum("n_same").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.count("leaf").alias("n_leaves"), F.max("n_bytes").alias("n_bytes"),
        F.max("own_a").alias("own_a"), F.max("own_b").alias("own_b")))

    # What a node spares is put down at its smallest conversation, and so counted once at each node above.
    spared = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("spared"))
    below = with_running(steps.select("conv_id", *NODE).join(spared, ["conv_id", "depth"], "left"), "conv_id", -F.floor(F.col("depth") / BLOCK),
                         [F.desc("depth")], below=(F.sum, F.coalesce("spared", F.lit(0).cast("long"))))
    saved = below.groupBy(*NODE).agg(F.sum("below").alias("saved_bytes"))

    above = [(F.col("depth") - 1).alias("depth"), *[F.col(f"key_{x}").bitwiseXOR(F.col(f"own_{x}")).alias(f"key_{x}") for x in "ab"]]
    children = nodes.where("depth > 0").select(*above).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    full = cut_lineage(nodes.join(saved, NODE).join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))

    parents = full.select(*[F.col(c).alias(f"above_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"), "n_children")
    is_hot = F.col("n_children") * MOST_HOT > full.count()
    below_root = full.where("depth > 0").select("*", *[x.alias(f"_{c}") for x, c in zip(above, NODE, strict=True)])
    meets = (F.col("_depth") == F.col("above_depth")) & (F.col("_key_a") == F.col("above_key_a")) & (F.col("_key_b") == F.col("above_key_b"))
    hot, others = (parents.where(x).drop("n_children") for x in (is_hot, ~is_hot))
    linked = below_root.join(F.broadcast(hot), meets).unionByName(below_root.join(F.broadcast(hot), meets, "left_anti").join(others, meets))
    columns = ["conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", *NODE]
    top = full.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    ends = whole.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_PER_PART).alias("part")).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    return ConversationTree(linked.select(*columns).unionByName(top.select(*columns)), ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's list of ``ends``, as decimal numbers joined by commas; lists are read part by part."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch[c].tolist() for c in NODE), batch["conv_ids"], strict=True):
                text = ",".join(map(str, ids)).encode()
                if own == node:
                    digest.update(b"," + text)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = own, sha256(text)
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    return ends.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInPandas(digests, "depth long, key_a long, key_b long, ends_sha256 string")
