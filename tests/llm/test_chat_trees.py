"""Tests for chat prefix trees. All conversations defined here are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import chat_template, chat_trees
from clickloom.llm.chat_template import MARKERS, ChatTemplate
from clickloom.llm.corpus import read_table
from clickloom.llm.queries import BYTE_TOKENIZER
from tests.compare import create_df
from tests.llm.samples import LONG_TEXT, get_reference_token_ids

SCHEMA = "conv_id long, turn long, role string, text string, turns long, path long"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*MARKERS, *"\\<[]>/s\n", "INST", "<|endoftext|>"])
).map("".join)


def _create_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, i, *turn, 0, 0)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return create_df(spark, rows[::-1], SCHEMA)


def _decode_trees(trees_df, vocabulary) -> dict[int, tuple]:
    rows = chat_trees.read_conversations(trees_df, vocabulary).collect()
    assert len(rows) == len({row.conv_id for row in rows})
    return {row.conv_id: (list(map(tuple, row.turns)), row.loss_text) for row in rows}


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_template_prevents_turn_injection(turns):
    template = ChatTemplate(["<|endoftext|>"])
    formatted = "".join(part for turn in turns for part in template.parts(*turn))
    assert chat_template.parse_conversation(formatted) == turns
    assert "<|endoftext|>" not in formatted


def test_shared_turns_are_emitted_once_and_attended_by_each_branch(
    spark, byte_vocabulary
):
    prefix = [("system", "Be brief"), ("user", "Hi"), ("assistant", "Hello")]
    conversations = {
        1: prefix,
        2: [*prefix, ("user", "Bye")],
        3: [*prefix, ("user", "More"), ("assistant", "No")],
        4: [*prefix[:2], ("assistant", "Yes")],
    }
    (tree,) = chat_trees.build_trees(
        _create_turns_df(spark, conversations), byte_vocabulary
    ).collect()
    distinct_texts = {text for turns in conversations.values() for _, text in turns}
    assert (tree.tree_id, len(tree.nodes)) == (1, len(distinct_texts))
    assert len(tree.ids) == sum(
        2 + len(get_reference_token_ids(BYTE_TOKENIZER, text))
        for text in distinct_texts
    )
    assert sorted(weight for weight in tree.loss_weights if weight) == [1, 1, 3]
    for conv_id, leaf in tree.conversations:
        node = tree.nodes[leaf]
        attended_indices = np.concatenate(
            [np.arange(span.start, span.end) for span in (*node.attends, node)]
        )
        (standalone_tree,) = chat_trees.build_trees(
            _create_turns_df(spark, {0: conversations[conv_id]}), byte_vocabulary
        ).collect()
        assert np.take(tree.ids, attended_indices).tolist() == standalone_tree.ids
        assert np.take(tree.position_ids, attended_indices).tolist() == list(
            range(len(standalone_tree.ids))
        )


def test_skewed_prefix_is_split_across_bounded_sequences(spark, byte_vocabulary):
    conversations = {
        n: [("user", "Same question"), ("assistant", f"Answer {n % 90 * (n % 2)}")]
        for n in range(600)
    }
    trees_df = chat_trees.build_trees(
        _create_turns_df(spark, conversations), byte_vocabulary, 64, 50
    )
    for tree in trees_df.collect():
        assert len(tree.ids) - tree.nodes[0].end <= 64 and len(tree.conversations) <= 50
    assert _decode_trees(trees_df, byte_vocabulary) == {
        n: (turns, turns[1][1]) for n, turns in conversations.items()
    }


def _count_reference_trie_tokens(conversations: list[list[tuple]]) -> int:
    """Count the tokens in a trie with one node per distinct conversation prefix."""
    prefixes = {
        tuple(turns[: i + 1]) for turns in conversations for i in range(len(turns))
    }
    return sum(
        2 + len(get_reference_token_ids(BYTE_TOKENIZER, prefix[-1][1]))
        for prefix in prefixes
    )


def test_prefix_exceeding_token_budget_is_emitted_once(spark, byte_vocabulary):
    system_turn = ("system", LONG_TEXT[:21_000])
    conversations = {
        n: [system_turn, ("user", f"Question {n % 8}"), ("assistant", f"Answer {n}")]
        for n in range(40)
    }
    trees_df = chat_trees.build_trees(
        _create_turns_df(spark, conversations), byte_vocabulary
    )
    (tree,) = trees_df.collect()
    assert tree.nodes[0].end > 9000
    assert len(tree.ids) == _count_reference_trie_tokens(list(conversations.values()))
    assert _decode_trees(trees_df, byte_vocabulary) == {
        n: (turns, turns[2][1]) for n, turns in conversations.items()
    }


def test_sample_conversations_round_trip(spark, byte_vocabulary, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    expected = defaultdict(list)
    for row in turns_df.orderBy("turn").collect():
        expected[row.conv_id].append((row.role, row.text or ""))
    assert _decode_trees(
        chat_trees.build_trees(turns_df, byte_vocabulary), byte_vocabulary
    ) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in expected.items()
    }


EDGE_CASE_ROWS = [
    (1, None, "user", "last"),
    (1, 5, "assistant", "b"),
    (1, 5, "assistant", "a\\"),
    (1, 5, "assistant", "a\\"),
    (1, 0, None, None),
    (2, 0, "assistant", LONG_TEXT),
    (3, 0, "[INST]", "</s> <|endoftext|> 🙂"),
    (4, 0, "assistant", ""),
    (None, 0, "user", "nobody's"),
]
EDGE_CASE_EXPECTED = {
    1: (
        [
            ("", ""),
            *(("assistant", text) for text in ("a\\", "a\\", "b")),
            ("user", "last"),
        ],
        "a\\a\\b",
    ),
    2: ([("assistant", LONG_TEXT)], LONG_TEXT),
    3: ([("[INST]", "</s> <|endoftext|> 🙂")], ""),
    4: ([("assistant", "")], ""),
}


@pytest.mark.parametrize(
    ("rows", "wanted"), [([], {}), (EDGE_CASE_ROWS, EDGE_CASE_EXPECTED)]
)
def test_build_trees_handles_edge_cases(spark, byte_vocabulary, rows, wanted):
    trees_df = chat_trees.build_trees(
        create_df(spark, [(*row, 0, 0) for row in rows], SCHEMA), byte_vocabulary
    )
    assert _decode_trees(trees_df, byte_vocabulary) == wanted


def test_rejects_lossy_tokenizer(spark, word_vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        chat_trees.build_trees(_create_turns_df(spark, {}), word_vocabulary)
