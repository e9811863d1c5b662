"""Training examples from conversations: one for each reply, with all turns before it as context.

A turn is written as

    ### role: text</turn>

and a line break. An example is the text of a conversation up to one
assistant turn; only that turn's own text is trained on. Strings that mark
turns are broken up by a backslash where they stand inside a text or a role,
and backslashes are doubled, so that no text can pose as a turn and every text
can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
START, BETWEEN, END = "### ", ": ", "</turn>\n"

# First characters of what needs breaking up; a role must not end early either.
_IN_TEXT = r"\\|#(?=## )|<(?=/turn>)"
_IN_ROLE = _IN_TEXT + "|:(?= )"


def _plain(escaped: Column) -> Column:
    return F.regexp_replace(escaped, r"(?s)\\(.)", "$1")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """conv_id, example, last, text, loss_start and loss_end, one row per reply.

    The characters of text from loss_start (counted from 0) up to loss_end are
    trained on; they are the reply itself, escaped. example is the number of
    the turn that the example ends with. The last example of a conversation
    holds it whole: if it doesn't end with a reply, one more example does, and
    trains on nothing. Every example repeats its context, so the examples of a
    conversation grow with the square of its turns.

    Turns follow the column turn (nulls first), then role and text as written; a repeated
    row is a turn of its own. A null role or text is empty, rows with a null
    conv_id form one conversation, and an empty table gives no examples. Texts
    of any length are kept whole. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.regexp_replace(text, _IN_TEXT, r"$0\\")
    written = F.concat(F.lit(START), F.regexp_replace(role, _IN_ROLE, r"$0\\"), F.lit(BETWEEN), said, F.lit(END))
    turn = F.struct("turn", role.alias("role"), written.alias("written"), F.length(said).alias("chars"))
    whole = conversations.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    n = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (F.element_at("turns", i)["role"] == TRAINED_ROLE) | (i == n))
    shown = whole.select("conv_id", F.explode(ends).alias("example"), F.col("turns.role").alias("roles"),
                         F.col("turns.written").alias("written"), F.col("turns.chars").alias("chars"))
    reply = F.when(F.element_at("roles", F.col("example")) == TRAINED_ROLE, F.element_at("chars", F.col("example"))).otherwise(0)
    examples = shown.select("conv_id", "example", (F.col("example") == F.size("roles")).alias("last"),
                            F.array_join(F.slice("written", F.lit(1), F.col("example")), "").alias("text"), reply.alias("reply"))
    end = F.length("text") - len(END)
    return examples.select("conv_id", "example", "last", "text", (end - F.col("reply")).alias("loss_start"), end.alias("loss_end"))


def chat_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their texts.

    conv_id; n_turns and turns_sha256, the hash of every turn's role and text,
    each followed by a line break; loss_chars and loss_sha256, the length and
    hash of all text that is trained on, in order; formatted_chars, the length
    of all examples together.
    """
    trained = F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    read = examples.select("conv_id", F.struct("example", _plain(trained).alias("text")).alias("trained"),
                           F.when(F.col("last"), F.col("text")).alias("whole"), F.length("text").alias("chars"))
    read = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("trained"))["text"].alias("trained"),
                                       F.max("whole").alias("whole"), F.sum("chars").alias("formatted_chars"))
    turns = F.slice(F.split("whole", END), F.lit(1), F.size(F.split("whole", END)) - 1)

    def role_and_text(turn: Column) -> Column:
        at = F.instr(turn, BETWEEN)
        return F.concat(_plain(turn.substr(F.lit(len(START) + 1), at - len(START) - 1)), F.lit("\n"),
                        _plain(turn.substr(at + len(BETWEEN), F.length(turn))), F.lit("\n"))

    said = read.select("conv_id", F.array_join("trained", "").alias("trained"), turns.alias("turns"), "formatted_chars")
    return said.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", role_and_text), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
