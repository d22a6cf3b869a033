import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from joblens.llm import chat, tables
from tests.llm.corpus import assert_no_python_udfs, with_conflicting_columns
from tests.support import records, read_stored_table, values

# All conversations in this file are synthetic test data.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = ",".join(
    f"{name}:{data_type}" for name, data_type in chat.PART_FIELDS.items()
)
MESSAGE_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def compute_expected_digests(ordered_rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in ordered_rows:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield dict(
            zip(
                DIGEST_COLUMNS,
                (conv_id, len(turns), full_digest, len(loss_text), loss_digest),
            )
        )


def assert_round_trip(turns, ordered_rows):
    digests = chat.digest_conversations(
        chat.format_conversations(chat.text_messages(turns))
    )
    assert_no_python_udfs(digests)
    assert values(digests, *DIGEST_COLUMNS) == values(
        compute_expected_digests(ordered_rows)
    )


def test_sample_conversations_round_trip(spark, corpus_dir):
    assert_round_trip(
        tables.read(spark, corpus_dir, "conversations"),
        values(read_stored_table(corpus_dir, "conversations")),
    )


def test_control_strings_in_text_are_escaped(spark):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.TURN,
        chat.CONTENT,
        chat.END,
        "<|image_1|>",
        *"\\\\<|>[\n$é\ufeff\U0001f600",
    ]
    adversarial = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(900)
    ]
    rows = [
        (i // 6, i, ("user", "assistant", adversarial[i - 1])[i % 3], text)
        for i, text in enumerate(adversarial)
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA)
    assert_round_trip(turns, rows)
    for (formatted,) in values(
        chat.format_conversations(chat.text_messages(turns)), "formatted"
    ):
        assert formatted.count("<|") == 3 * 6
        assert not any(control in formatted for control in chat.CONTROL_STRINGS[1:])


def test_edge_case_rows(spark):
    rows = [
        (1, 0, "assistant", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, None, "no role"),
        (1, 1, "assistant", None),
        (1, 2, "assistant", "é" * 1_000_000),
        (1, None, "assistant", ""),
        (None, None, None, None),
        *((2, turn, "assistant", f"turn {turn}") for turn in range(20_000)),
    ]
    turns = with_conflicting_columns(spark.createDataFrame(rows[::-1], TURN_SCHEMA))
    assert_round_trip(turns, rows)
    assert_round_trip(turns.filter("conv_id = 3"), [])


def test_typed_parts_become_numbered_placeholders(spark):
    user_parts = [
        {"type": "text", "text": "Größe?"},
        {"type": "image", "uri": "a.png", "width": 449, "height": 448},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "note", "text": "<|image_1|>"},
    ]
    unsized_parts = [
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        None,
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
        (2, 0, "user", unsized_parts),
    ]
    formatted = chat.format_conversations(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    first, second = records(formatted.orderBy("conv_id"))
    assert first["formatted"] == (
        "<|turn|>user<|content|>Größe?\n<|image_1|>\n<|audio_2|><|end|>\n"
        "<|turn|>assistant<|content|><|document_3|>\n<\\|image_1|><|end|>\n"
        "<|turn|>user<|content|><|end|>\n"
    )
    attachments = values(first["attachments"], "number", "type", "uri", "tokens")
    assert attachments == [
        (1, "image", "a.png", 512),
        (2, "audio", "b.wav", 51),
        (3, "document", "c.pdf", 1536),
    ]
    for item in first["attachments"]:
        assert first["formatted"].startswith(
            f"<|{item['type']}_{item['number']}|>", item["start"]
        )
    (span,) = first["loss_spans"]
    assert first["formatted"][span["start"] :][: span["length"]] == "<\\|image_1|>"
    assert (first["attachment_tokens"], second["attachment_tokens"]) == (2099, 257)
    assert (
        formatted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_concatenated_chunks_match_full_conversation(spark, many_tasks):
    rng = random.Random(0)
    parts = [
        {"type": "text", "text": "é</s>"},
        {"type": "text"},
        {"type": "image"},
        {"type": "audio"},
        None,
    ]
    rows = [
        (
            rng.choice([1, 1, 2, None]),
            rng.choice([0, 1, 2, 10**12, None]),
            rng.choice(["user", "assistant", None]),
            rng.choice([None, *(rng.choices(parts, k=count) for count in range(4))]),
        )
        for _ in range(300)
    ]
    messages = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:50], MESSAGE_SCHEMA)
    ).withColumn("chunk", lit(9))

    def concatenate_chunks(formatted_rows):
        texts = defaultdict(str)
        loss_spans = defaultdict(list)
        attachments = defaultdict(list)
        for row in formatted_rows:
            conv_id, text = row["conv_id"], row["formatted"]
            offset = len(texts[conv_id])
            loss_spans[conv_id] += [
                (offset + span["start"], span["length"]) for span in row["loss_spans"]
            ]
            attachments[conv_id] += [
                {**item, "start": offset + item["start"]} for item in row["attachments"]
            ]
            texts[conv_id] += text
        return texts, loss_spans, attachments

    chunked = chat.format_in_chunks(messages, chunk_turns=7)
    assert_no_python_udfs(chunked)
    chunks = records(chunked.orderBy("chunk"))
    assert max(row["formatted"].count(chat.TURN) for row in chunks) == 7
    assert concatenate_chunks(chunks) == concatenate_chunks(
        records(chat.format_conversations(messages))
    )
    assert chat.format_in_chunks(messages.filter("conv_id = 3")).isEmpty()
    with pytest.raises(ValueError):
        chat.format_in_chunks(messages, chunk_turns=0)


def test_long_conversation_is_distributed_across_partitions(spark, many_tasks):
    turns = spark.range(30_000).selectExpr(
        "id DIV 30000 AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    chunks = chat.format_in_chunks(chat.text_messages(turns), chunk_turns=100)
    partition_sizes = [
        count
        for (count,) in values(chunks.groupBy(spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 300 and max(partition_sizes) < 75


def test_chunked_digests_match_unchunked_digests(spark):
    # Synthetic turns with nulls, ties, duplicates and control strings.
    rng = random.Random(7)
    texts = [None, "", "ё🚀", "\\", chat.END, "plain"]
    choices = [None, 1, 1, 2], [None, *range(40)], [None, "user", "assistant"], texts
    rows = [tuple(map(rng.choice, choices)) for _ in range(200)]
    messages = chat.text_messages(spark.createDataFrame(rows, TURN_SCHEMA))
    digests = chat.digest_chunks(chat.format_in_chunks(messages, chunk_turns=7))
    expected = chat.digest_conversations(chat.format_conversations(messages))
    assert_no_python_udfs(digests)
    assert digests.dtypes == expected.dtypes and values(digests) == values(expected)


def test_control_strings_from_other_chat_templates_round_trip(spark):
    rows = [
        (-1, turn, role, "</s>[INST] ok [/INST]")
        for turn, role in enumerate(["user", "assistant"])
    ]
    chunks = chat.format_in_chunks(
        chat.text_messages(spark.createDataFrame(rows, TURN_SCHEMA))
    )
    assert values(chat.digest_chunks(chunks), *DIGEST_COLUMNS) == values(
        compute_expected_digests(rows)
    )
    ((formatted, is_whole),) = values(chunks, "formatted", "is_whole")
    assert is_whole and formatted.count(r"<\/s>[\INST] ok [\/INST]") == 2


def test_short_conversations_are_shuffled_once(spark, corpus_dir):
    chunks = chat.format_in_chunks(
        chat.text_messages(tables.read(spark, corpus_dir, "conversations")),
        chunk_turns=6,
    )
    plan = chunks.filter("is_whole")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
    expected = compute_expected_digests(
        values(read_stored_table(corpus_dir, "conversations"))
    )
    assert values(chat.digest_chunks(chunks), *DIGEST_COLUMNS) == values(expected)
