"""Format conversations as training texts of bounded length.

Each turn becomes ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. A conversation is cut
between turns into spans of new turns. Running totals of the turns' tokens decide where. Each
span becomes one training text, which begins with the conversation's system turn and a limited
number of turns from the span before. Only the assistant's new texts count towards the loss, so
every one of them is a target exactly once.

Control strings inside texts are escaped, and ``read_turns`` restores them. Null roles and texts count
as empty. Turns are ordered by number, null first, then by role and text; repeated rows are all kept. A
null conversation id is one conversation. A turn is never cut, so a very long one makes a long text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.frames import narrow, stored

SPAN_TOKENS, HISTORY_TOKENS = 1536, 256
TURNS_PER_STRETCH = 1024
START, STOP = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n((?:[^<]|<(?!\|))*)" + re.escape(STOP))


def escape(text: str) -> str:
    """The text without control strings: a backslash goes before each one's bar and each backslash."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text, flags=re.DOTALL)


def token_estimate(text: Column) -> Column:
    """About four bytes to a token, and five tokens for the marks around a turn."""
    return F.ceil(F.octet_length(text) / 4) + 5


def _with_running_totals(turns: DataFrame) -> DataFrame:
    """Adds how many tokens and long turns come before each turn of its conversation.

    Totals run within stretches of turn numbers, and once over one row per stretch, so that a
    conversation of any length is spread over many tasks.
    """
    sums = turns.groupBy("conv", "stretch").agg(F.sum("tokens").alias("tokens"), F.sum("long").alias("longs"))
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("conv").alias("of"), F.col("stretch").alias("at"),
                          F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before"),
                          F.coalesce(F.sum("longs").over(earlier), F.lit(0)).alias("longs_before"))
    before = Window.partitionBy("conv", "stretch").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    local = (turns.withColumn("begin", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
             .withColumn("longs", F.coalesce(F.sum("long").over(before), F.lit(0))))
    here = local["conv"].eqNullSafe(offsets["of"]) & local["stretch"].eqNullSafe(offsets["at"])
    return local.join(offsets, here).select(
        "conv", "turn", "role", "text", "tokens", "long", (F.col("begin") + F.col("tokens_before")).alias("begin"),
        (F.col("longs") + F.col("longs_before")).alias("longs"))


@F.arrow_udf(T.StructType([
    T.StructField("formatted", T.StringType()),
    T.StructField("loss", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])))]))
def render(windows: pa.Array) -> pa.Array:
    """The text of each list of turns, and the stretches of characters that count towards the loss."""
    texts, losses = [], []
    for turns in windows.to_pylist():
        parts, loss, size = [], [], 0
        for turn in turns:
            head = f"{START}{escape(turn['role']).replace('\n', '\\n')}\n"
            body = escape(turn["text"])
            if turn["place"] == 2 and turn["role"] == "assistant":
                loss.append({"start": size + len(head), "stop": size + len(head) + len(body)})
            parts += [head, body, STOP]
            size += len(head) + len(body) + len(STOP)
        texts.append("".join(parts))
        losses.append(loss)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(losses, kind)], ["formatted", "loss"])


def format_conversations(turns: DataFrame, span_tokens: int = SPAN_TOKENS, history_tokens: int = HISTORY_TOKENS,
                         conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Training texts: ``conv, span, formatted, loss, repeated``, with spans in ascending order.

    A text holds at most ``span_tokens`` of new turns, unless a single turn is longer, besides the system
    turn and ``history_tokens`` of the turns before. ``repeated`` is the number of turns at its
    start that are not new.
    """
    rows = narrow(turns, conv=conv_col, turn=turn_col, role=role_col, text=text_col)
    half = span_tokens // 2
    rows = rows.select("conv", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = (rows.withColumn("tokens", token_estimate(F.col("text")))
            .withColumn("long", (F.col("tokens") > half).cast("int"))
            .withColumn("stretch", F.floor(F.col("turn") / TURNS_PER_STRETCH)))
    # Turns that begin within the same half of the limit stay together; a longer turn is on its own.
    span = F.struct(F.floor(F.col("begin") / half).alias("half"), (F.col("longs") * 2 + F.col("long")).alias("longs"))
    placed = stored(_with_running_totals(rows).withColumn("span", span), "turns")
    order = Window.partitionBy("conv").orderBy("span")
    spans = (placed.groupBy("conv", "span").agg(F.max(F.col("begin") + F.col("tokens")).alias("end"))
             .select(F.col("conv").alias("of"), F.col("span").alias("at"), "end", F.lead("span").over(order).alias("next")))
    system = (F.col("begin") == 0) & (F.col("role") == "system")
    own = placed.select("conv", "span", F.lit(2).alias("place"), "turn", "role", "text")
    here = F.col("conv").eqNullSafe(F.col("of")) & (F.col("span") == F.col("at"))
    history = (placed.where(~system).join(spans.where("next IS NOT NULL"), here)
               .where(F.col("end") - F.col("begin") <= history_tokens)
               .select("conv", F.col("next").alias("span"), F.lit(1).alias("place"), "turn", "role", "text"))
    kept = (placed.where(system).join(spans, F.col("conv").eqNullSafe(F.col("of")) & (F.col("span") != F.col("at")))
            .select("conv", F.col("at").alias("span"), F.lit(0).alias("place"), "turn", "role", "text"))
    windows = (own.union(history).union(kept).groupBy("conv", "span")
               .agg(F.sort_array(F.collect_list(F.struct("place", "turn", "role", "text"))).alias("turns"),
                    F.sum((F.col("place") < 2).cast("int")).alias("repeated")))
    return windows.withColumn("done", render("turns")).select("conv", "span", "done.formatted", "done.loss", "repeated")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The role and text of every turn in a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def target_texts(formatted: str, loss: list[dict[str, int]]) -> list[str]:
    """The texts that count towards the loss, with control strings restored."""
    return [unescape(formatted[part["start"]:part["stop"]]) for part in loss]
