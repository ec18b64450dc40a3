"""Test chat formatting with hand-computed examples and round-trip parsing."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhaul.llm.chat import (
    START_STATE,
    ChatTemplate,
    validate_conversations,
    format_turns,
    compute_round_trip_digests,
)
from tests.llm.support import table
from tests.support import to_multiset

HEADING_TEMPLATE = ChatTemplate(
    "### ", ": ", "[end]", (), {START_STATE: ("a",), "a": ("a",)}, ("a",), ("a",)
)

# Synthetic fragments that mimic template markers and escape sequences.
TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</",
    "turn>",
    "\\",
    "0",
    "2",
    "\n",
    "#",
    " ",
    ":",
    "[end]",
    "é",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map(
    "".join
)


# All chat turns in this file are synthetic.
@pytest.fixture
def turns(spark):
    return lambda rows: table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def digest(text):
    return sha256(text.encode()).hexdigest()


@given(
    st.sampled_from([ChatTemplate(), HEADING_TEMPLATE]),
    st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)),
)
def test_text_and_role_cannot_inject_markers(template, messages):
    formatted = "".join(
        segment.text for turn in messages for segment in template.segments(*turn)
    )
    assert template.parse(formatted) == messages
    assert (
        formatted.count(template.opening)
        == formatted.count(template.closing)
        == len(messages)
    )
    assert not any(token in formatted for token in template.reserved)


def test_loss_mask_includes_only_assistant_text(turns):
    formatted_df = format_turns(
        turns([(1, 8, "assistant", "a </turn> \\"), (1, 3, "user", "hi")])
    )
    assert [row.segments for row in formatted_df.orderBy("position").collect()] == [
        [("<turn>user\n", False), ("hi", False), ("</turn>", False)],
        [("<turn>assistant\n", False), ("a \\2 \\0", True), ("</turn>", False)],
    ]


def test_validation_reports_first_invalid_role_transition(turns):
    cases = {
        ("system", "user", "assistant", "tool", "assistant"): (None, True),
        ("user", "assistant", "user"): (None, False),
        ("assistant", "assistant"): ("'assistant' cannot begin", True),
        ("user", "user", "system"): ("'user' cannot follow 'user'", False),
        ("user", None): ("'' cannot follow 'user'", False),
    }
    rows = [
        (n, turn, role, "")
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    results = (
        validate_conversations(format_turns(turns(rows))).orderBy("conv_id").collect()
    )
    assert [row[1:] for row in results] == list(cases.values())


@pytest.mark.parametrize("numbers", [300, 2], ids=["rising turns", "repeating turns"])
def test_long_conversation_split_across_tasks_matches_single_task(
    turns, many_tasks, numbers
):
    roles = ["user", "assistant", "user", "assistant", "assistant", "tool", "user"]
    df = turns(
        [(1, n % numbers * 3 - 55, roles[n % 7], f"{n % 90}") for n in range(900)]
    )
    sliced_df = format_turns(df, turns_per_slice=7)
    assert (
        sliced_df.orderBy("position").collect()
        == format_turns(df).orderBy("position").collect()
    )
    assert len(to_multiset(sliced_df.selectExpr("spark_partition_id()"))) > 4


def test_edge_case_rows_round_trip_in_deterministic_order(turns):
    long_text = "<turn>" * 300_000
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "assistant", long_text),
        *[(None, 0, "user", "b")] * 2,
        (None, 0, "user", "a"),
        (None, 0, None, None),
    ]
    (result,) = compute_round_trip_digests(format_turns(turns(rows))).collect()
    transcript = (
        f"\n\nuser\na\nuser\nb\nuser\nb\nassistant\n{long_text}\nassistant\nlast\n"
    )
    assert result[:5] == (
        None,
        6,
        digest(transcript),
        len(long_text) + 4,
        digest(f"{long_text}last"),
    )
    assert result.faults == 5


@pytest.mark.parametrize("turns_per_slice", [3, 4096])
def test_is_last_flags_only_final_turn_of_each_conversation(turns, turns_per_slice):
    rows = [
        (length, turn, "user", "") for length in (1, 3, 4, 9) for turn in range(length)
    ]
    formatted_df = format_turns(turns(rows), turns_per_slice=turns_per_slice)
    last_turns_df = formatted_df.where("is_last").select("conv_id", "position")
    assert to_multiset(last_turns_df) == to_multiset([(1, 0), (3, 2), (4, 3), (9, 8)])


def test_digests_are_independent_of_partitioning_and_row_order(turns, configure):
    roles = ["user", "assistant"]
    lengths = range(1, 12)
    rows = [(n, i, roles[i % 2], f"{n}.{i}") for n in lengths for i in range(n)]
    expected = [
        (n, n, digest("".join(f"{roles[i % 2]}\n{n}.{i}\n" for i in range(n))))
        for n in lengths
    ]
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    formatted_df = format_turns(turns(rows), turns_per_slice=8)
    middle_reordered_df = formatted_df.orderBy(
        "conv_id", formatted_df.position > 0, "is_last", "role"
    )
    for input_df in formatted_df, formatted_df.repartition(3), middle_reordered_df:
        assert to_multiset(
            compute_round_trip_digests(input_df).select(
                "conv_id", "n_turns", "turns_sha256"
            )
        ) == to_multiset(expected)


def test_empty_input_returns_no_conversations(turns):
    assert compute_round_trip_digests(format_turns(turns([]))).isEmpty()


@pytest.mark.parametrize(
    "marker", [{"closing": "##"}, {"opening": ""}, {"separator": "\\"}]
)
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(**marker)
