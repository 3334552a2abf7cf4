"""Chat conversations as training text, in built-in functions only.

A message is a list of typed parts: text, images, audio and documents.  Each part
is visited in order.  Text is written out; an attachment leaves a placeholder, and
its reference is recorded with the number of tokens that the model will put in its
place.  A turn is written as

    <|turn|>role<|says|>content<|end|>

with a line break between parts, and only what the assistant says is marked to be
learned.  Texts can't forge a turn: wherever a control string of this or another
common template occurs in a text, a backslash is put after its first character, and
reading takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The type of a message's parts.  ``width`` and ``height`` are pixels.
PARTS = "array<struct<kind string, text string, reference string, width int, height int, seconds double, pages int>>"
ATTACHMENTS = ("image", "audio", "document")
#: An image has a token for each square of so many pixels a side.
IMAGE_SQUARE = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024
LEARNED_ROLE = "assistant"

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What follows the first character of control strings: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """``text`` with a backslash in every control string, so that none is left; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def text_part(text: Column) -> Column:
    """The parts of a message that is only text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *(F.lit(None).alias(n) for n in ("reference", "width", "height", "seconds", "pages")))).cast(PARTS)


def _tokens(part: Column) -> Column:
    """How many tokens an attachment takes; one if its size isn't known."""
    squares = F.ceil(part["width"] / IMAGE_SQUARE) * F.ceil(part["height"] / IMAGE_SQUARE)
    size = (
        F.when(part["kind"] == "image", squares)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .otherwise(part["pages"].cast("long") * TOKENS_PER_PAGE)
    )
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")


def _visited(part: Column) -> Column:
    """What a part leaves in the text, and its attachment if it is one."""
    attached = F.coalesce(part["kind"].isin(*ATTACHMENTS), F.lit(False))
    attachment = F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"), _tokens(part).alias("tokens"))
    return F.struct(
        F.when(attached, F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(escaped(part["text"])).alias("text"),
        F.when(attached, attachment).alias("attachment"),
    )


def formatted_conversations(messages: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each conversation, ready for a tokenizer.

    ``messages`` has the columns ``key``, ``turn``, ``role`` and ``parts`` (see ``PARTS``);
    others are ignored.  Every kind of part that isn't an attachment is text.  NULL
    roles, texts and lists of parts are empty.  Turns are ordered by number, NULL first, then by role
    and content; repeated rows are repeated turns.  The columns of the result:

    - ``pieces``: the text in order, as an array of (text, learned);
    - ``attachments``: (kind, reference, tokens) for each placeholder, in order;
    - ``attachment_tokens``: the tokens of all attachments, less their placeholders.

    Messages are written out before they are grouped.  A conversation is one row
    of the result, so it must fit in memory as a whole.
    """
    visited = F.transform(F.coalesce("parts", F.array().cast(PARTS)), _visited)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.array_join("visited.text", "\n").alias("content"), F.array_compact("visited.attachment").alias("attachments"))
    turns = messages.select(key, "turn", "role", visited.alias("visited")).select(key, turn.alias("turn"))
    grouped = turns.groupBy(key).agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    written = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(SAYS)), F.lit(False)),
        piece(t["content"], t["role"] == LEARNED_ROLE), piece(F.lit(END), F.lit(False)))))
    attachments = F.flatten("turns.attachments")
    extra = F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"] - 1)
    return grouped.select(key, written.alias("pieces"), attachments.alias("attachments"), extra.alias("attachment_tokens"))


def full_text(pieces: str = "pieces") -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(f"{pieces}.text", "")


def learned_text(pieces: str = "pieces") -> Column:
    """What a formatted conversation has to teach, as it was said."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learned"]), lambda p: unescaped(p["text"])), "")


def turns_of(text: Column) -> Column:
    """The turns of a formatted text, read back as an array of (role, text)."""
    turns = F.split(text, r"<\|turn\|>")
    parts = F.transform(F.slice(turns, F.lit(2), F.size(turns)), lambda t: F.split(t, r"<\|(?:says|end)\|>"))
    return F.transform(parts, lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))
