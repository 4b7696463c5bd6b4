"""Conversations are rebuilt from quotations. All messages here are made up for the test."""

import os
import random

from packledger.llm.quoted_threads import rebuild_conversations
from packledger.session import shared_dir

SCHEMA = "message_id bigint, text string, id string, level string"


def rebuilt(spark, messages):
    frame = spark.createDataFrame([(key, text, "x", "y") for key, text in messages], SCHEMA)
    return {row["message_id"]: (row["conversation_id"], row["turn"], row["parent_id"], row["text"]) for row in rebuild_conversations(frame).collect()}


def test_replies_follow_their_quotations(spark):
    found = rebuilt(spark, [
        (1, "Where is the\nstation?"),
        (2, "> Where is the\n> station?\nTwo streets on."),
        (3, "> > Where is the station?\n> Two   streets on.\nThank you!"),
        (4, ">> Two streets on.\n> Thank you!\nYou are welcome."),
        (5, "Another topic"),
        (6, "> a sentence that nobody wrote\nHm."),
    ])
    assert found == {
        1: (1, 0, None, "Where is the\nstation?"), 2: (1, 1, 1, "Two streets on."), 3: (1, 2, 2, "Thank you!"),
        4: (1, 3, 3, "You are welcome."), 5: (5, 0, None, "Another topic"), 6: (6, 0, None, "Hm."),
    }


def test_a_reply_that_trims_more_than_its_parent(spark):
    found = rebuilt(spark, [(1, "a"), (2, "> a\nb"), (3, "> > a\n> b\nc"), (4, "> c\nd"), (5, "> > c\n> d\ne"), (6, "> e\nf")])
    assert {key: row[:3] for key, row in found.items()} == {at: (1, at - 1, at - 1 or None) for at in range(1, 7)}


def test_a_long_thread_and_a_much_quoted_message(spark):
    messages = [(0, "turn 0")] + [(at, f"> > turn {at - 2}\n> turn {at - 1}\nturn {at}") for at in range(2, 40)]
    messages[1:1] = [(1, "> turn 0\nturn 1")]
    messages += [(1000 + at, f"> turn 0\nanswer {at}") for at in range(200)]
    found = rebuilt(spark, messages)
    assert all(found[at][:2] == (0, at) for at in range(40))
    assert all(found[1000 + at][:3] == (0, 1, 0) for at in range(200))


def test_odd_rows_and_empty_table(spark):
    found = rebuilt(spark, [(1, None), (2, ""), (3, ">"), (4, "a"), (4, "a"), (None, "b"), (5, "> x\n" * 20_000)])
    assert found == {1: (1, 0, None, ""), 2: (2, 0, None, ""), 3: (3, 0, None, ""), 4: (4, 0, None, "a"), 5: (5, 0, None, "")}
    assert rebuilt(spark, []) == {}


def test_texts_are_stored_once_however_long_the_thread(spark):
    def stored():
        folder = shared_dir(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    random.seed(3)
    bodies = [f"turn {at}\n" + random.randbytes(10_000).hex() for at in range(64)]
    before = stored()
    found = rebuilt(spark, [(0, bodies[0])] + [(at, f"> turn {at - 1}\n{bodies[at]}") for at in range(1, 64)])
    assert {key: row[1:] for key, row in found.items()} == {at: (at, at - 1 if at else None, bodies[at]) for at in range(64)}
    assert stored() - before < 2 * sum(map(len, bodies))
