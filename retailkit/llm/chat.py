"""Chat transcripts for training, without the snapshots that longer conversations contain.

A chat log often stores a conversation again after every turn. Each conversation gets a rolling hash
of its turns; one whose turns are the beginning of a longer one is dropped, and of equal ones one
stays. What is left is rendered with role markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailkit.llm.staging import staged


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_copies and turns (array of role and text, in order) of each conversation that no other continues.

    turns: conv_id, turn, role and text; other columns are ignored. A repeated row counts once. Turns
    with one number follow each other by role, then text; those without a number come first. A NULL
    role or text counts as empty, and rows without a conversation id are left out. Of conversations
    with equal turns the smallest id stays, and n_copies says how many there are.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = staged(
        turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("turns")), "conversations"
    )
    each = whole.select("conv_id", F.size("turns").alias("size"), F.posexplode("turns").alias("at", "t"))
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = each.select(
        "conv_id",
        "size",
        (F.col("at") + 1).alias("n"),
        F.bit_xor(F.xxhash64("at", "t.role", "t.text")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("t.text", "t.role", "at")).over(so_far).alias("b"),
    )
    prefixes = staged(prefixes, "turn-prefixes")
    ended = prefixes.filter("n = size").groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    continued = staged(prefixes.filter("n < size").select("n", "a", "b").distinct(), "continued")
    kept = ended.join(continued, ["n", "a", "b"], "left_anti").select("conv_id", "n_copies")
    return whole.join(kept, "conv_id").select("conv_id", "n_copies", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def render(conversations: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """conv_id, n_copies, n_turns and text, in which each turn stands between markers after its role.

    Texts are kept as they are. When they may hold the markers themselves, tokenise them as ordinary text.
    """
    turn = F.transform("turns", lambda t: F.concat(F.lit(start), t["role"], F.lit("\n"), t["text"], F.lit(end + "\n")))
    return conversations.select("conv_id", "n_copies", F.size("turns").alias("n_turns"), F.array_join(turn, "").alias("text"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The rendered text of every conversation that is no snapshot of a longer one."""
    return render(maximal_conversations(spark.read.parquet(f"{folder}/conversations.parquet")))
