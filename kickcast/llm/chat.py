"""Chat formatting by prefix-target expansion, using only Spark SQL functions.

Each assistant turn becomes a separate training example: all preceding turns form its context, and the loss
covers only that reply. A turn is rendered as ``<|start|>role<|message|>text<|end|>``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.session import spread

ASSISTANT = "assistant"
# Longer conversations are split across tasks, each handling up to this many target turns.
TURNS_PER_TASK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, plus other ``reserved`` strings that a tokenizer would treat as control tokens.

    A control string inside a role or text is escaped by inserting a backslash after its first character. If it
    already has backslashes there, one more is added, so escaping is reversible and leaves all other text unchanged.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        special_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or special_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no opening character inside"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, none of which may appear in escaped text."""
        return self.start, self.message, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, f"({self._openers()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, rf"({self._openers()})\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(rendered_turn, self.message, 1), self.start, -1
            )
            text = F.substring_index(rendered_turn, self.message, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.end}\E"), ""), parse_turn
        )

    def _openers(self) -> str:
        """Build a regex matching the first character of a control string, allowing any backslashes after it."""
        first_chars = "".join(
            sorted({rf"\x{{{ord(control[0]):x}}}" for control in self.controls})
        )
        suffix_pattern = "|".join(
            rf"(?<=\Q{control[0]}\E)\\*+\Q{control[1:]}\E" for control in self.controls
        )
        return f"[{first_chars}](?={suffix_pattern})"


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    train_end_marker: bool = True,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per assistant turn.

    Each example has ``conv_id``, ``n_turns``, the ``formatted`` text, and a loss mask given by ``loss_start``
    (zero-based) and ``loss_chars``, in code points. The mask covers the reply, plus its end marker if
    ``train_end_marker`` is set. With ``keep_unanswered``, a conversation ending in a non-assistant turn also yields
    an example with an empty mask. ``is_whole`` flags the example that contains all turns.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort first, ties are broken by role and text, and duplicate rows are kept. Nothing is truncated, so a conversation
    must fit in one row, as must its last example. Other columns are ignored, and empty input produces empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", role, text)))

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.start),
            template.escape(turn["role"]),
            F.lit(template.message),
        )
        return F.struct(
            (turn["role"] == ASSISTANT).alias("is_reply"),
            F.length(header).alias("head_chars"),
            F.concat(header, template.escape(turn["text"]), F.lit(template.end)).alias(
                "written"
            ),
        )

    conversations = turns.groupBy("conv_id").agg(
        F.transform(sorted_turns, render_turn).alias("turns")
    )
    chunks = _split_long_conversations(
        conversations.withColumn("n_all", F.size("turns"))
    )
    examples = chunks.withColumn(
        "n_turns", F.explode(F.sequence("first_target", F.size("turns")))
    )

    target = F.element_at("turns", F.col("n_turns"))
    is_whole = F.col("n_turns") == F.col("n_all")
    chars_after_header = F.length(target["written"]) - target["head_chars"]
    formatted = F.array_join(F.slice("turns", 1, F.col("n_turns"))["written"], "")
    loss_chars = F.when(
        target["is_reply"],
        chars_after_header - (0 if train_end_marker else len(template.end)),
    ).otherwise(0)
    return examples.where(
        target["is_reply"] | (is_whole & F.lit(keep_unanswered))
    ).select(
        "conv_id",
        F.col("n_turns").cast("long").alias("n_turns"),
        is_whole.alias("is_whole"),
        formatted.alias("formatted"),
        (F.length(formatted) - chars_after_header).alias("loss_start"),
        loss_chars.alias("loss_chars"),
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(
        F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))
    )


def _split_long_conversations(conversations: DataFrame) -> DataFrame:
    """Add ``first_target`` and repartition long conversations as multiple rows, each ending at its last target."""
    is_long = F.col("n_all") > TURNS_PER_TASK
    chunks = (
        conversations.where(is_long)
        .withColumn(
            "first_target",
            F.explode(F.sequence(F.lit(1), "n_all", F.lit(TURNS_PER_TASK))),
        )
        .withColumn(
            "turns", F.slice("turns", 1, F.col("first_target") + TURNS_PER_TASK - 1)
        )
    )
    short_conversations = conversations.where(~is_long).withColumn(
        "first_target", F.lit(1)
    )
    return short_conversations.unionByName(spread(chunks, "conv_id", "first_target"))
