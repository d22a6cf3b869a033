"""Format multimodal conversations for training, using only built-in Spark functions.

A message is a list of text, image, audio and document parts. A visitor renders each part as text or a numbered
placeholder, and each conversation is concatenated into one string::

    <|turn|>user<|content|>What is this?
    <|image_1|><|end|>
    <|turn|>assistant<|content|>A heron.<|end|>

Texts and roles are escaped by doubling backslashes and inserting a backslash into every control string. This
prevents content from being parsed as a special token, and `unescape` restores the original exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    row_number,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring,
    transform,
    when,
)

from joblens import scratch
from joblens.functions.evaluation import let_bind
from joblens.operators.ordered import SLICE, slice_totals
from joblens.operators.reshape import join_null_safe
from joblens.operators.salting import join_salted, salt_mask

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>\n"
# This template's special token prefix, plus tokens from other common chat templates that a tokenizer might recognize.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<SYS>", "</SYS>")

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_MESSAGE_ORDER = ("no_turn", "turn", "no_role", "role", "parts")
# Sorted rows are counted in slices of 2 ** _SLICE_BITS rows.
_SLICE_BITS = 16


@dataclass(frozen=True)
class PartVisitor:
    """Renders parts and computes the token count of each attachment placeholder. Subclass to support other types.

    Missing or invalid sizes fall back to the minimum: one tile, one audio token or one page.
    """

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def attachment_types(self) -> dict[str, Callable[[Column], Column]]:
        return {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }

    def is_attachment(self, part: Column) -> Column:
        return coalesce(part["type"].isin(*self.attachment_types()), lit(False))

    def visit(self, part: Column, attachment_number: Column) -> Column:
        """Render a part as a struct of ``text`` and ``tokens``. Only attachments have a token count."""
        rendered = _build_rendered_part(self.visit_text(part), lit(None))
        for kind, count_tokens in self.attachment_types().items():
            placeholder = concat(
                lit(f"<|{kind}_"), attachment_number.cast("string"), lit("|>")
            )
            rendered = when(
                part["type"] == kind,
                _build_rendered_part(placeholder, count_tokens(part)),
            ).otherwise(rendered)
        return rendered

    def visit_text(self, part: Column) -> Column:
        return escape(part["text"])

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_or_one(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return tiles_x * tiles_y * self.tokens_per_tile

    def visit_audio(self, part: Column) -> Column:
        return _ceil_or_one(part["seconds"] * self.tokens_per_second)

    def visit_document(self, part: Column) -> Column:
        return _ceil_or_one(part["pages"]) * self.tokens_per_page


def text_messages(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to messages with a single text part."""
    values = {"type": lit("text"), "text": col("text")}
    part = struct(
        *[
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        ]
    )
    return turns.select("conv_id", "turn", "role", array(part).alias("parts"))


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Format ``messages (conv_id, turn, role, parts)`` as one row per conversation. Parts must match `PART_FIELDS`.

    - ``formatted``: the full conversation, without truncation.
    - ``loss_spans``: zero-based spans of the text parts from ``loss_role``, in code points and UTF-8 bytes.
    - ``attachments``: each placeholder's number, type, uri, start offset and token count, in order.
    - ``attachment_tokens``: the total token count of the attachments.

    Messages are ordered by turn, nulls last, with ties broken by role and content. Duplicate rows become separate
    turns. A null role, text or parts list is treated as empty, unknown part types are treated as text, and messages
    with a null ``conv_id`` form one conversation. Other columns are ignored. Empty input produces empty output.

    Requires one shuffle. For conversations too large to fit in a single row, use `format_in_chunks`.
    """
    return _format(
        _with_sort_keys(messages).withColumn("attachments_before", lit(0)),
        ["conv_id"],
        visitor,
        loss_role,
    )


def format_in_chunks(
    messages: DataFrame,
    chunk_turns: int = 256,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Format conversations of any size as one row per zero-based ``chunk`` of up to ``chunk_turns`` messages.

    Concatenating a conversation's chunks gives the same text as `format_conversations`, with the same handling of
    nulls, ties and duplicates. Placeholders are numbered across the conversation, while spans and start offsets are
    relative to their chunk. ``is_whole`` is true if the conversation has only one chunk.

    Messages are counted first, without their text, so the text of a single-chunk conversation is shuffled only once.
    Only longer conversations need a global sort, and no window or group holds more than one chunk of messages.
    """
    if chunk_turns < 1:
        raise ValueError("A chunk must hold at least one turn")
    message_counts = messages.groupBy("conv_id").agg(
        count("*").alias("messages"), salt_mask("turn")
    )
    long_conversations = scratch.stage(
        message_counts.filter(col("messages") > chunk_turns)
    )
    joined = join_salted(
        _with_sort_keys(messages), long_conversations, "conv_id", "turn", "left"
    )

    single_chunk = format_conversations(
        joined.filter(isnull("messages")), visitor, loss_role
    )
    chunked = _assign_chunks(joined.filter(isnotnull("messages")), chunk_turns, visitor)
    multi_chunk = _format(chunked, ["conv_id", "chunk"], visitor, loss_role).withColumn(
        "is_whole", lit(False)
    )
    return multi_chunk.unionByName(
        single_chunk.withColumns({"chunk": lit(0), "is_whole": lit(True)})
    )


def _assign_chunks(
    messages: DataFrame, chunk_turns: int, visitor: PartVisitor
) -> DataFrame:
    """Add ``chunk`` and, for chunks with attachments, ``attachments_before`` by joining small count tables."""
    indexed = _with_ordinals(messages).withColumn(
        SLICE, shiftright("place", _SLICE_BITS)
    )
    slice_stats = indexed.groupBy("conv_id", SLICE).agg(
        count("*").alias("count"), F.min("place").alias("first")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy(SLICE)
    ) - col("count")
    offsets = scratch.stage(
        slice_stats.select(
            "conv_id", SLICE, (preceding_count - col("first")).alias("shift")
        )
    )
    chunk_id = expr(f"(place + shift) DIV {chunk_turns:d}")
    chunked = join_null_safe(indexed, offsets, ["conv_id", SLICE]).withColumn(
        SLICE, chunk_id
    )

    counts = chunked.withColumn(
        "attached", size(F.filter("parts", visitor.is_attachment))
    ).filter("attached > 0")
    prefix_sums = scratch.stage(
        slice_totals(counts, ["conv_id"], "attached").select("conv_id", SLICE, "before")
    )
    joined = join_null_safe(chunked, prefix_sums, ["conv_id", SLICE], "left")
    return joined.withColumnsRenamed({SLICE: "chunk", "before": "attachments_before"})


@scratch.tidy
def _with_ordinals(messages: DataFrame) -> DataFrame:
    """Add ``place``, an id in message order that is consecutive within a partition and stable once materialized."""
    sorted_messages = scratch.stage(messages).sort("conv_id", *_MESSAGE_ORDER)
    return sorted_messages.withColumn("place", monotonically_increasing_id())


def _format(
    messages: DataFrame, keys: Sequence[str], visitor: PartVisitor, loss_role: str
) -> DataFrame:
    parts = _render_parts(_explode_parts(messages, keys), keys, visitor)
    parts = parts.withColumn("segment", concat("opening", "flat.text", "closing"))

    def start_offset(length_fn: Callable[[str], Column]) -> Column:
        return (
            F.sum(length_fn("segment")).over(_cumulative_window(keys))
            - length_fn("segment")
            + length_fn("opening")
        )

    parts = parts.withColumns(
        {"start": start_offset(length), "byte_start": start_offset(octet_length)}
    )
    lengths = length("flat.text").alias("length"), octet_length("flat.text").alias(
        "byte_length"
    )
    in_loss_mask = (col("role") == loss_role) & ~col("is_attachment")
    attachment = struct("number", "part.type", "part.uri", "start", "flat.tokens")
    return parts.groupBy(*keys).agg(
        array_join(
            _collect_sorted(struct("message", "position", "segment"))["segment"], ""
        ).alias("formatted"),
        _collect_sorted(
            when(in_loss_mask, struct("start", "byte_start", *lengths))
        ).alias("loss_spans"),
        _collect_sorted(when(col("is_attachment"), attachment)).alias("attachments"),
        coalesce(F.sum("flat.tokens"), lit(0)).alias("attachment_tokens"),
    )


def escape(text: Column) -> Column:
    escaped = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
    for control in CONTROL_STRINGS:
        escaped = replace(escaped, lit(control), lit(f"{control[0]}\\{control[1:]}"))
    return escaped


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs, one per turn."""
    turns = F.filter(split(formatted, rf"\Q{END}\E"), lambda turn: turn != "")

    def parse_turn(turn: Column) -> Column:
        role, text = (
            unescape(split_part(turn, lit(CONTENT), lit(part_num)))
            for part_num in (1, 2)
        )
        return struct(
            substr(role, lit(len(TURN) + 1)).alias("role"), text.alias("text")
        )

    return transform(turns, parse_turn)


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each loss span. Uses byte offsets to avoid scanning for code point positions."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            substring(
                data, span["byte_start"].cast("int") + 1, span["byte_length"]
            ).cast("string")
        )

    return let_bind(
        formatted.cast("binary"),
        lambda data: transform(spans, lambda span: extract_span(data, span)),
    )


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests from `format_conversations` output, for reconciliation with its input."""
    return _compute_digests(_parse_formatted(conversations, ["conv_id"]))


def digest_chunks(chunks: DataFrame) -> DataFrame:
    """Compute the `digest_conversations` result for `format_in_chunks` output, parsing and counting per chunk.

    Spark's SHA-256 hashes a single value, so the two hashed texts are still concatenated per conversation. Only
    multi-chunk conversations are shuffled for this.
    """
    texts = _collect_sorted(struct("chunk", "lines", "loss"))
    count_aggs = [
        F.sum(name).alias(name)
        for name in ("n_turns", "loss_chars", "formatted_chars", "attachment_tokens")
    ]
    text_aggs = [array_join(texts[name], "").alias(name) for name in ("lines", "loss")]
    merged = (
        _parse_formatted(chunks.filter(~col("is_whole")), ["conv_id", "chunk"])
        .groupBy("conv_id")
        .agg(*count_aggs, *text_aggs)
    )
    return digest_conversations(chunks.filter("is_whole")).union(
        _compute_digests(merged)
    )


def _parse_formatted(formatted: DataFrame, keys: Sequence[str]) -> DataFrame:
    parsed = formatted.select(
        *keys,
        read_turns(col("formatted")).alias("turns"),
        array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "").alias(
            "loss"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    counts = {
        "n_turns": size("turns").cast("long"),
        "loss_chars": length("loss").cast("long"),
    }
    return parsed.withColumns({"lines": array_join(lines, ""), **counts}).drop("turns")


def _compute_digests(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "attachment_tokens",
    )


def _with_sort_keys(messages: DataFrame) -> DataFrame:
    projected = messages.select("conv_id", "turn", col("role").cast("string"), "parts")
    return projected.withColumns({"no_turn": isnull("turn"), "no_role": isnull("role")})


def _explode_parts(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode to one row per part, indexed by ``message`` and ``position``. Messages without parts keep one row."""
    numbered = messages.withColumn(
        "message", row_number().over(Window.partitionBy(*keys).orderBy(*_MESSAGE_ORDER))
    )
    parts = posexplode_outer("parts").alias("position", "part")
    return numbered.select(
        *keys,
        "message",
        "role",
        "attachments_before",
        size("parts").alias("part_count"),
        parts,
    )


def _render_parts(
    parts: DataFrame, keys: Sequence[str], visitor: PartVisitor
) -> DataFrame:
    is_attachment = visitor.is_attachment(col("part"))
    attachment_number = col("attachments_before") + count_if(is_attachment).over(
        _cumulative_window(keys)
    )
    numbered = parts.withColumns(
        {"is_attachment": is_attachment, "number": attachment_number}
    )
    header = concat(lit(TURN), escape(col("role")), lit(CONTENT))
    return numbered.withColumns(
        {
            "opening": when(col("position") > 0, "\n").otherwise(header),
            "flat": visitor.visit(col("part"), col("number")),
            "closing": when(col("position") < col("part_count") - 1, "").otherwise(END),
        }
    )


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("message", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _build_rendered_part(text: Column, tokens: Column) -> Column:
    return struct(text.alias("text"), tokens.cast("long").alias("tokens"))


def _ceil_or_one(value: Column) -> Column:
    return when(value.between(1, 2**31), ceil(value)).otherwise(1)


def _collect_sorted(item: Column) -> Column:
    return sort_array(collect_list(item))
