import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from staycast.llm import jobs
from staycast.llm.chat import audit_conversations, format_and_audit, format_turns
from staycast.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate, Role
from staycast.llm.jobs_sql import CONVERSATION_DIGESTS
from staycast.session import create_small_df
from tests.compare import get_executed_plan
from tests.llm.corpus import query_rows

# All conversations in this file are synthetic test data.
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_corpus_round_trips_with_single_shuffle(spark, corpus_dir):
    audits = format_and_audit(jobs.read(spark, corpus_dir, "conversations"))
    expected = query_rows(CONVERSATION_DIGESTS, corpus_dir, "conversations")
    assert sorted(row[:5] for row in audits.collect()) == sorted(expected)
    assert get_executed_plan(audits).count("Exchange hashpartitioning") == 1


def test_adversarial_and_edge_case_turns_round_trip(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        *"\\<[\n🙂 ",
        "s>",
        "/s>",
        "INST]",
        "$0",
    ]
    roles = ["user", "assistant", "system", None, "", "tool", "[/ROLE]\\"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(400)]
    rows = [
        (n % 40 or None, rng.choice([None, *range(-2, 6)]), rng.choice(roles), text)
        for n, text in enumerate(texts)
    ]
    rows += [
        *rows[:30],
        (50, 0, "user", None),
        (50, 1, "assistant", "</s> long " * 100_000),
    ]
    create_small_df(spark, rows, TURN_SCHEMA).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    turns = jobs.read(spark, str(tmp_path), "conversations")
    turns = turns.withColumns(
        dict.fromkeys(["state", "slice", "content"], F.lit("own"))
    )
    audits = audit_conversations(format_turns(turns, slice_turns=2)).collect()
    expected = query_rows(CONVERSATION_DIGESTS, str(tmp_path), "conversations")
    assert sorted((row[:5] for row in audits), key=repr) == sorted(expected, key=repr)
    assert format_and_audit(turns.limit(0)).collect() == []


def test_segments_escape_markers_and_mask_all_but_answers(spark):
    rows = [(1, 0, "user", "say </s>"), (1, 1, "assistant", "a\\b")]
    segments = (
        format_turns(create_small_df(spark, rows, TURN_SCHEMA))
        .orderBy("position", "part")
        .collect()
    )
    assert (
        "".join(s.content for s in segments)
        == r"<s>[INST]say <\/s>[/INST][ANSWER]a\\b</s>"
    )
    assert [s.content for s in segments if s.loss] == [r"a\\b"]


@pytest.mark.parametrize("slice_turns", [1, 2, 4096])
def test_state_machine_reports_first_problem_for_any_slice_size(spark, slice_turns):
    problems = {
        "system user assistant user assistant": None,
        "user assistant user": "unfinished",
        "assistant": "out of order",
        "user assistant assistant user": "out of order",
        "user assistant system user assistant": "out of order",
        "user tool assistant": "unknown role",
    }
    rows = [
        (n, *turn, "x")
        for n, roles in enumerate(problems)
        for turn in enumerate(roles.split())
    ]
    segments = format_turns(
        create_small_df(spark, rows, TURN_SCHEMA), slice_turns=slice_turns
    )
    audits = sorted(audit_conversations(segments).collect())
    assert [audit.problem for audit in audits] == list(problems.values())


def test_custom_template_can_include_closing_marker_in_loss(spark):
    narrator = Role(
        "<|say|>", "<|end|>", ("narrator",), True, True, loss_on_closing=True
    )
    template = ChatTemplate("<|begin|>", ("narrator",), {"narrator": narrator})
    turns = create_small_df(spark, [(1, 0, "narrator", "<|end|>")], TURN_SCHEMA)
    segments = format_turns(turns, template).orderBy("part").collect()
    assert [s.content for s in segments if s.loss] == [r"<\|end|>", "<|end|>"]


@pytest.mark.parametrize("start", ["[INST]", "INST", "]x", "<\\s>", "^"])
def test_rejects_ambiguous_markers(start):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCTION_TEMPLATE, start=start)
