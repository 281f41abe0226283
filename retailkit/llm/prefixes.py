"""The tree of conversation beginnings, for prefix caching.

Conversations are rebuilt: each one continues the beginning of another, its base. No rebuilt text is
ever put together. A fingerprint of turns is a sum of turn values times powers of a base, modulo a
prime. Fingerprints of two sequences combine into that of both in a row, so the fingerprint of every
rebuilt beginning follows from running sums over the stored turns: one of the base's head and one of
the own turns. Conversations with equal fingerprints share a node of the tree. Equality is verified
by the digests of the stored turns that the members of a node end with; if two different beginnings
ever met, all fingerprints are taken anew with other values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailkit.llm.lookup import look_up
from retailkit.llm.staging import staged

#: The longest head that a conversation takes over from its base, and how many share a base.
HEAD, FAMILY = 5, 100

#: Modulus and multiplier of each of the four parts of a fingerprint; products fit a long.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
MULTIPLIERS = (1103515245, 1664525, 69069, 1812433253)

NODE = ["depth", "a", "b"]


def _power(base: int, exponent: Column, prime: int) -> Column:
    """base ** exponent modulo a prime, for exponents below 2**31, by repeated squaring."""
    squares = [pow(base, 1 << bit, prime) for bit in range(31)]
    steps = F.sequence(F.lit(0), F.greatest(F.lit(0), F.length(F.bin(exponent)) - 1))
    table = F.array(*[F.lit(x).cast("long") for x in squares])
    return F.aggregate(steps, F.lit(1).cast("long"), lambda product, bit: F.when(
        F.getbit(exponent, bit.cast("int")) == 1, product * F.get(table, bit) % prime).otherwise(product))


def turn_sums(turns: DataFrame, seed: int) -> DataFrame:
    """conv_id, at (1, 2, ...), chars, digest and sums of each stored turn.

    sums are the four running fingerprints of the conversation up to this turn. digest tells turns
    apart by role and text. Long conversations are summed by a window that spills to disk.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "digest")
    turn = turns.filter("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.length(text).cast("long").alias("chars"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256).alias("digest"))
    placed = turn.withColumn("at", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum((F.pmod(F.xxhash64("digest", F.lit(seed * 4 + i)), F.lit(p - 1)) + 1) * _power(m, F.col("at"), p) % p).over(so_far) % p
            for i, (p, m) in enumerate(zip(PRIMES, MULTIPLIERS, strict=True))]
    return placed.select("conv_id", "at", "chars", "digest", F.array(*sums).alias("sums"))


def _nothing() -> Column:
    """The sums of no turns."""
    return F.array_repeat(F.lit(0).cast("long"), len(PRIMES))


def families(stored: DataFrame) -> DataFrame:
    """Each conversation with what it takes from its base, from turn_sums().

    Columns: conv_id, taken (own turns given up), theirs (the first turns of the base), head (how
    many of them it takes over), size (its turns after that) and skipped (the sums of the turns given
    up). At most HEAD turns of a conversation are gathered, before the shuffle.
    """
    first = F.sort_array(F.collect_list(F.when(F.col("at") <= HEAD, F.struct("at", "chars", "digest", "sums"))))
    known = staged(stored.groupBy("conv_id").agg(F.max("at").alias("own"), first.alias("mine")), "conversation-heads")
    bases = known.filter(F.col("conv_id") % FAMILY == 0).select(F.col("conv_id").alias("base"), F.col("mine").alias("theirs"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (HEAD + 1)).cast("int")
    each = known.withColumns({"taken": taken, "base": F.col("conv_id") - F.col("conv_id") % FAMILY}).join(bases, "base", "left")
    head = F.when(F.col("theirs").isNull(), 0).otherwise(F.least("taken", F.size("theirs")))
    return each.withColumn("head", head).select(
        "conv_id", "taken", "theirs", "head", (F.col("head") + F.greatest(F.col("own") - F.col("taken"), F.lit(0))).alias("size"),
        F.coalesce(F.get("mine", F.col("taken") - 1)["sums"], _nothing()).alias("skipped"))


def rebuilt_beginnings(stored: DataFrame) -> DataFrame:
    """Every beginning of every rebuilt conversation, the empty one included, from turn_sums().

    Columns: conv_id, depth (turns), a and b (fingerprint), before (fingerprint of the beginning
    one turn shorter), chars and digest of the last turn, and size, the turns of the conversation.
    """
    each = staged(families(stored), "families")
    empty = each.select("conv_id", "size", F.lit(0).alias("depth"), _nothing().alias("sums"), F.lit(0).cast("long").alias("chars"), F.lit("").alias("digest"))
    heads = each.select("conv_id", "size", F.explode(F.slice("theirs", F.lit(1), F.col("head"))).alias("t")).select(
        "conv_id", "size", F.col("t.at").alias("depth"), "t.sums", "t.chars", "t.digest")
    # Own turns move from place at to at - taken + head, which divides their part of a sum by a power.
    begun = F.coalesce(F.get("theirs", F.col("head") - 1)["sums"], _nothing()).alias("begun")
    own = stored.join(each.select("conv_id", "size", "taken", "head", "skipped", begun), "conv_id").filter("at > taken")
    sums = []
    for i, (p, m) in enumerate(zip(PRIMES, MULTIPLIERS, strict=True)):
        inverse = F.array(*[F.lit(pow(m, -back, p)).cast("long") for back in range(HEAD + 1)])
        moved = F.pmod(F.col("sums")[i] - F.col("skipped")[i], F.lit(p)) * F.get(inverse, F.col("taken") - F.col("head"))
        sums.append((F.col("begun")[i] + moved) % p)
    own = own.select("conv_id", "size", (F.col("at") - F.col("taken") + F.col("head")).alias("depth"), F.array(*sums).alias("sums"), "chars", "digest")
    both = [(F.col("sums")[i] * 2**31 + F.col("sums")[i + 1]).alias(name) for i, name in ((0, "a"), (2, "b"))]
    every = empty.unionByName(heads).unionByName(own).select("conv_id", "size", "depth", *both, "chars", "digest")
    return every.withColumn("before", F.lag(F.struct("a", "b")).over(Window.partitionBy("conv_id").orderBy("depth")))


def _ends(beginnings: DataFrame) -> DataFrame:
    """For each node where conversations end: the digest of their ids, in order and joined by commas.

    Ids are joined in blocks by many tasks; the digest then reads the blocks of a node one after
    another, so that no list of all its conversations is ever held.
    """
    blocks = beginnings.filter("depth = size").groupBy(*NODE, F.floor(F.col("conv_id") / 4096).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            out = []
            for *here, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")], strict=True):
                if here == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256(ids.encode())
            yield _rows(out)
        if node:
            yield _rows([(*node, digest.hexdigest())])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*NODE, "ends_sha256"])

    placed = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return placed.mapInArrow(run, "depth int, a bigint, b bigint, ends_sha256 string")


def _verified_nodes(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The beginnings, and the nodes that they form: first (smallest member), n_convs, longest and before."""
    seed = 0
    while True:
        beginnings = staged(rebuilt_beginnings(staged(turn_sums(turns, seed), "turn-sums")), "beginnings")
        nodes = staged(beginnings.groupBy(*NODE).agg(
            F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.max("size").alias("longest"), F.min("before").alias("before"),
            ((F.min("digest") != F.max("digest")) | (F.min("before") != F.max("before"))).alias("mixed")), "nodes")
        if nodes.filter("mixed").isEmpty():
            return beginnings, nodes
        seed += 1


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per different beginning of the rebuilt conversations, from the empty one on.

    turns: conv_id, turn, role and text; other columns are ignored. Turns are ordered by number,
    those without one first, and equal numbers by role and text; repeated rows are turns of their
    own. A NULL role or text counts as empty. Rows without a conv_id are left out. A conversation c
    takes over the first h turns of c - c % 100 in place of its own, h being crc32(c) % 6.

    Columns: conv_id (the smallest member names the node), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (beginnings below or here that nothing continues), saved_tokens (characters
    that a cache of beginnings saves below and here) and ends_sha256 (of the ids that end here).

    Sums over a node's subtree are sums over its members: each node is counted by its first member
    only, and each conversation adds up its own turns from the end. So the work grows with the number
    of turns, whatever the shape of the tree.
    """
    beginnings, nodes = _verified_nodes(turns)
    named = nodes.select(F.col("first").alias("conv_id"), "depth", (F.col("longest") == F.col("depth")).alias("leaf"))
    counted = beginnings.join(named, ["conv_id", "depth"], "left")
    to_end = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    below = counted.select(
        *NODE, F.sum(F.when(F.col("leaf"), 1).otherwise(0)).over(to_end).alias("leaves"),
        F.sum(F.when(F.col("leaf").isNull(), F.col("chars")).otherwise(0)).over(to_end).alias("saved"))
    subtrees = below.groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), "before.a", "before.b").agg(F.count("*").alias("n_children"))
    tree = staged(reduce(lambda left, right: left.join(right, NODE, "left"), (subtrees, children, _ends(beginnings)), nodes), "tree")

    parents = tree.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("first").alias("parent_conv_id"), F.col("n_children").alias("rows"))
    below_root = tree.filter("depth > 0").withColumns({"pa": F.col("before.a"), "pb": F.col("before.b")})
    with_parents = look_up(below_root, parents, ["depth", "pa", "pb"], "rows", tree.count())
    every = with_parents.unionByName(tree.filter("depth = 0"), allowMissingColumns=True)
    return every.select(
        F.col("first").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of all conversations of a folder."""
    return prefix_tree(spark.read.parquet(f"{folder}/conversations.parquet"))
