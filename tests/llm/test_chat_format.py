"""Chat examples: exact round trips.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, strategies as st

from rebuy.llm import chat_format as chat

TURNS = st.lists(st.tuples(st.sampled_from(["user", "assistant", None, "<|im_end|>"]),
                           st.text(alphabet="ab\\<|/s>[INST]\n", max_size=20)), max_size=6)


@given(TURNS)
def test_every_reply_is_trained_once_and_turns_come_back(turns):
    examples = list(chat.examples_of(turns))
    told = [(r or "", t) for r, t in turns]
    replies = [t for r, t in told if r == "assistant"]
    trained = [chat.unescape(x[a:b]) for n, x, a, b in examples if n is not None]
    assert trained == replies
    assert (chat.read_turns(examples[-1][1]) if examples else []) == told
    for number, text, _, _ in examples:
        if number is not None:
            assert chat.read_turns(text) == told[:number + 1]


def test_control_strings_do_not_survive_in_texts():
    text = "</s>[INST] ok [/INST] <|im_end|> <<SYS>>"
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in ("</s>", "[INST]", "[/INST]", "<|", "<<SYS>>"))


def test_digests_of_odd_conversations(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 2, "user", "c"), (2, 0, None, "x"),
            (None, 0, "assistant", "n")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: r for r in
             chat.digest_examples(chat.expand_replies(turns)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[1]["turns_sha256"] == sha("user\n\nassistant\nb\nuser\nc\n")
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[1]["loss_sha256"]) == (3, 1, sha("b"))
    assert (found[2]["n_turns"], found[2]["loss_chars"], found[2]["loss_sha256"]) == (1, 0, sha(""))
    assert found[None]["loss_sha256"] == sha("n")
