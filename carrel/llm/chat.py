"""Convert conversations into one training example per reply, using only built-in functions."""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline_outer,
    length,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from carrel.functions.arithmetic import integer_divide
from carrel.functions.columns import as_column, union_by_name
from carrel.llm.corpus import null_to_empty
from carrel.operators.joins import lookup
from carrel.operators.ordering import build_ranked_lists, explode_ranks
from carrel.storage.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    r"""The format of a chat turn: ``opening``, role, ``separator``, text, ``closing``.

    Within a role or text, these three delimiters and the ``reserved`` strings are escaped with a
    backslash after their first character: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes
    ``<\\/s>``. All other text is unchanged. Escaping is always reversible and ensures that content
    is never parsed as a delimiter.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|endoftext|>")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string has at least two characters and no backslash"
            )
        for (i, left), (j, right) in product(enumerate(self.controls), repeat=2):
            suffixes = (left[start:] for start in range(i == j, len(left)))
            if any(
                suffix.startswith(right) or right.startswith(suffix)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"The control strings {left!r} and {right!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column | str) -> Column:
        """Escape the control strings in ``text``."""
        return regexp_replace(text, self._control_start(), r"$1\\")

    def unescape(self, text: Column | str) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, self._control_start() + r"\\", "$1")

    def write_turn(self, role: Column | str, text: Column | str) -> Column:
        """Format one turn with delimiters, escaping its role and text."""
        opening, separator, closing = map(lit, self.controls[:3])
        return concat(opening, self.escape(role), separator, self.escape(text), closing)

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse formatted text into its original turns, as ``array<struct<role, text>>``."""

        def parse(turn: Column) -> Column:
            body = substr(turn, lit(len(self.opening) + 1))
            role, text = (
                substring_index(body, self.separator, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse
        )

    def _control_start(self) -> str:
        """Build a regex matching the first character of a control string at any escape depth."""
        patterns = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )
        # A one-character lookahead rejects most positions without trying every alternative.
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self.controls})
        )
        return f"(?=[{first_chars}])({'|'.join(patterns)})"


def expand_replies(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = 512,
) -> DataFrame:
    """Build one training example per reply from ``(conv_id, turn, role, text)`` rows.

    Returns ``(conv_id, n_turns, part, text, loss_start, loss_end, is_last)``. An example's text
    contains the first ``n_turns`` turns, ending with the reply. The loss mask covers only the reply
    text: the zero-based code point range ``[loss_start, loss_end)``. With ``keep_unanswered``, a
    conversation that doesn't end in a reply produces an extra example with all its turns and an
    empty loss mask.

    Tasks collect at most ``turns_per_part`` turns per group. Longer examples are split across
    multiple rows, to be concatenated in ``part`` order; all others are a single row with part 0.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation.
    """
    columns = (
        "conversation.conv_id",
        "n_turns",
        "part",
        "text",
        "loss_start",
        "loss_end",
        "is_last",
    )
    final, context = _build_example_parts(
        conversations, template, reply_role, keep_unanswered, turns_per_part
    )
    return final.select(*columns).union(context.select(*columns))


def audit_replies(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    reply_role: str = "assistant",
    turns_per_part: int = 512,
) -> DataFrame:
    """Build the :func:`expand_replies` examples, parse them back and compute audit checksums.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    n_examples)``. ``turns_sha256`` hashes the role and text of every turn, each followed by a
    newline. ``loss_sha256`` hashes all trainable text in order. Unanswered turns are kept, and
    nulls and duplicates are handled as in :func:`expand_replies`.

    Conversations are parsed in the partition where they were grouped. Only multi-part ones are
    shuffled again, each into a single task, because partial SHA-256 digests can't be merged.
    """

    def to_plain_text(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def concat_ordered(order_by: str, text: Column) -> Column:
        fragments = collect_list(when(text != "", struct(order_by, text.alias("text"))))
        return array_join(sort_array(fragments)["text"], "")

    def summarize(examples: DataFrame, *keys: str) -> DataFrame:
        turns = when(
            col("is_last"), transform(template.read_turns("text"), to_plain_text)
        )
        parsed = examples.withColumns(
            {"turns": turns, "reply": trainable_text(template)}
        )
        loss_text = concat_ordered("n_turns", col("reply"))
        metrics = {
            "n_turns": F.sum(array_size("turns")),
            "turns_sha256": sha2(concat_ordered("part", array_join("turns", "")), 256),
            "loss_chars": length(loss_text).cast("bigint"),
            "loss_sha256": sha2(loss_text, 256),
            "formatted_chars": F.sum(length("text")),
            "n_examples": count_if(col("part") == 0),
        }
        agg_exprs = (metric.alias(name) for name, metric in metrics.items())
        return (
            parsed.groupBy(*keys)
            .agg(*agg_exprs)
            .select("conversation.conv_id", *metrics)
        )

    final, context = _build_example_parts(
        conversations, template, reply_role, True, turns_per_part
    )
    long_audit = summarize(
        union_by_name([final.filter("is_long"), context]), "conversation"
    )
    return summarize(
        final.filter("NOT is_long"), "conversation", "part", "is_long"
    ).union(long_audit)


def trainable_text(
    template: ChatTemplate = ChatTemplate(), text: Column | str = "text"
) -> Column:
    """Extract and unescape the text covered by an example's loss mask."""
    start = col("loss_start")
    end = col("loss_end")
    return template.unescape(as_column(text).substr(start + 1, end - start))


def _build_example_parts(
    conversations: DataFrame,
    template: ChatTemplate,
    reply_role: str,
    keep_unanswered: bool,
    turns_per_part: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each example's final part, containing the reply, and its preceding context parts."""
    turn_offset = col("part") * turns_per_part

    def mark_example_end(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == reply_role
        is_last = turn_offset + index + 1 == col("total")
        loss_len = when(is_reply, length(template.escape(turn["text"]))).otherwise(0)
        end = struct(
            index.alias("index"), loss_len.alias("trainable"), is_last.alias("is_last")
        )
        return when(is_reply | (is_last & keep_unanswered), end)

    parts = _group_turns(conversations, turns_per_part).select(
        "conversation",
        "part",
        "is_long",
        transform("turns", lambda t: template.write_turn(t["role"], t["text"])).alias(
            "written"
        ),
        array_compact(transform("turns", mark_example_end)).alias("ends"),
    )
    examples = (
        parts.select("*", inline_outer("ends"))
        .filter(col("index").isNotNull())
        .withColumn("n_turns", turn_offset + col("index") + 1)
    )
    final_parts = (
        examples.withColumn(
            "text", array_join(F.slice("written", 1, col("index") + 1), "")
        )
        .withColumn("loss_end", length("text") - len(template.closing))
        .withColumn("loss_start", col("loss_end") - col("trainable"))
    )
    return final_parts, _context_parts(examples, parts)


def _group_turns(conversations: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect sorted ``turns`` per conversation ``part``, with the conversation's ``total`` count.

    Only conversations flagged ``is_long`` need a distributed sort to assign turns to parts.
    """
    sort_key = struct(col("turn").isNull().alias("last"), "turn").alias("place")
    turn = struct(
        sort_key,
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns = conversations.select(
        struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    totals = turns.groupBy("conversation").agg(count("*").alias("total"))
    long_convs = materialize(totals.filter(col("total") > turns_per_part))

    long_conv_turns = materialize(lookup(turns, long_convs, "conversation", "inner"))
    ranked_turns = build_ranked_lists(
        long_conv_turns, "conversation", ["turn"]
    ).with_places()
    part = integer_divide(col("place") - 1, turns_per_part).alias("part")
    short_conv_turns = lookup(turns, long_convs, "conversation", "left_anti").select(
        "*", lit(None), lit(0)
    )
    return (
        ranked_turns.select("conversation", "turn", "total", part)
        .union(short_conv_turns)
        .groupBy("conversation", "part", col("total").isNotNull().alias("is_long"))
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            coalesce(F.max("total"), count("*")).alias("total"),
        )
    )


def _context_parts(examples: DataFrame, parts: DataFrame) -> DataFrame:
    """Return the complete parts that precede each example's final part."""
    long_examples = examples.filter("is_long").select(
        "conversation", "n_turns", "is_last", "part"
    )
    part_keys = explode_ranks(long_examples, "part").withColumn("part", col("rank") - 1)
    texts = parts.filter("is_long").select(
        "conversation", "part", array_join("written", "").alias("text")
    )
    empty_loss_mask = {"loss_start": lit(0), "loss_end": lit(0)}
    return lookup(part_keys, texts, ["conversation", "part"], "inner").withColumns(
        empty_loss_mask
    )
