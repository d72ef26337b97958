"""Conversations as the text that a chat model is trained on.

A turn is a list of typed parts. A visitor has a method for each type and says which
text stands for a part and how many tokens the model puts in its place. Every turn is
then set between marks. Texts that hold such marks themselves are escaped, so marks
always are the template's own, and the escape can be undone.

Each formatted turn is a row, and a conversation is its rows in order, one after the
other. No task ever holds a whole conversation, however long it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break in a role, which ends at the first one.
BREAK = "<|break|>"
#: The role whose texts the model learns to write.
LEARNED = "assistant"
PARTS = "array<struct<kind string, text string, ref string, width int, height int, seconds double, pages int>>"


def escaped(text: Column) -> Column:
    r"""A text without ``<|``: each one, with any backslashes in it, gets one more (``<\|``)."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


@dataclass(frozen=True)
class PartVisitor:
    """What stands for a part, and how many tokens it expands to in the model.

    An image takes a token per square of ``patch`` pixels begun, audio ``per_second``
    and a document ``per_page``. Texts are counted by a tokenizer later on, so here they
    take none. A part whose size isn't given takes what one patch, second or page does.
    """

    patch: int = 28
    per_second: int = 25
    per_page: int = 256

    def text(self, part: Column) -> tuple[Column, Column]:
        return escaped(F.coalesce(part["text"], F.lit(""))), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        sides = [F.ceil(F.coalesce(part[side], F.lit(1)) / self.patch) for side in ("width", "height")]
        return F.lit("<|image|>"), sides[0] * sides[1]

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(F.coalesce(part["seconds"], F.lit(1.0)) * self.per_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.coalesce(part["pages"], F.lit(1)) * self.per_page

    def visit(self, part: Column) -> Column:
        """A struct of ``kind``, ``ref``, ``shown`` and ``tokens``. A part of another type, or none, is taken as text."""
        shown, tokens = self.text(part)
        kind = F.lit("text")
        for name, method in (("image", self.image), ("audio", self.audio), ("document", self.document)):
            own = part["kind"] == name
            other_shown, other_tokens = method(part)
            kind, shown = F.when(own, name).otherwise(kind), F.when(own, other_shown).otherwise(shown)
            tokens = F.when(own, other_tokens).otherwise(tokens)
        return F.struct(kind.alias("kind"), part["ref"].alias("ref"), shown.alias("shown"), tokens.cast("long").alias("tokens"))


def text_parts(text: Column) -> Column:
    """A plain text as the only part of its turn."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.cast("string").alias("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages")))


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """Format every turn of ``conv_id``, ``turn``, ``role`` and either ``parts`` or ``text``.

    Returns a row for each row of ``turns``:

    * ``conv_id`` and ``turn``, to order by; of equal turns the smaller ``formatted`` is first
    * ``formatted``: the turn between its marks, its parts a line or more each
    * ``loss_start``, ``loss_chars``: the code points of it that the model learns to write,
      those of an assistant's content without the marks
    * ``attachments``: type, reference and tokens of all parts but texts, in the order of
      their placeholders, and ``attachment_tokens``, their sum

    A null role, text or list of parts counts as empty. Other columns are ignored.
    """
    visitor = visitor or PartVisitor()
    parts = F.col("parts") if "parts" in turns.columns else text_parts(F.col("text"))
    seen = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.transform(parts, visitor.visit), F.array()).alias("seen"))
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    made = seen.select("conv_id", "turn", "role", head.alias("head"), F.array_join("seen.shown", "\n").alias("content"),
                       F.filter("seen", lambda part: part["kind"] != "text").alias("others"))
    return made.select(
        "conv_id", "turn", F.concat("head", "content", F.lit(f"{END}\n")).alias("formatted"),
        F.length("head").alias("loss_start"),
        F.when(F.col("role") == LEARNED, F.length("content")).otherwise(0).alias("loss_chars"),
        F.transform("others", lambda part: part.dropFields("shown")).alias("attachments"),
        F.aggregate("others", F.lit(0).cast("long"), lambda total, part: total + part["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back from their marks: ``conv_id``, ``turn``, ``role``, ``text``, and
    ``learned``, the text under the loss mask. Keeps ``formatted`` to order by."""
    inner = F.explode(F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 2**31 - 1))
    cut = formatted.select("*", inner.alias("inner")).withColumn("line", F.instr("inner", "\n"))
    role = F.expr("left(inner, line - 1)")
    text = F.expr(f"substr(inner, line + 1, length(inner) - line - {len(END) + 1})")
    learned = F.expr("substr(formatted, loss_start + 1, loss_chars)")
    return cut.select("conv_id", "turn", "formatted", unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
                      unescaped(text).alias("text"), unescaped(learned).alias("learned"))
