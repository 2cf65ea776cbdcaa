"""Chats rebuilt from event logs and formatted. All messages are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlens.llm.chat_log import DELTA, EDIT, REGENERATE, chat_digests, final_messages, formatted_chats, turns

EVENTS = "conv_id long, seq long, message long, kind string, role string, text string, turns string, segments int"


def table(spark, events):
    return spark.createDataFrame([(*e, "x", 1) for e in events], EVENTS).repartition(4)


def folded(events):
    """The messages left by a log, one event after the other."""
    chats = {}
    for conv, _, message, kind, role, text in sorted(set(events), key=lambda e: e[:3]):
        chat = chats.setdefault(conv, {})
        if kind == REGENERATE:
            for later in [m for m in chat if m >= message]:
                del chat[later]
            continue
        before = chat.get(message, ("", ""))[1] if kind == DELTA else ""
        chat[message] = (role, before + text)
    return {(c, m): said for c, chat in chats.items() for m, said in chat.items()}


def test_random_logs_fold_as_one_event_after_the_other(spark):
    rng, events = random.Random(1), []
    for conv in range(40):
        for seq in range(rng.randint(1, 30)):
            message = rng.randint(0, 5)
            kind = rng.choices([DELTA, EDIT, REGENERATE], [6, 1, 1])[0]
            events.append((conv, seq, message, kind, "user" if message % 2 else "assistant", rng.choice(["a", "bc", "", " d"])))
    got = final_messages(table(spark, events + events[::3])).collect()
    assert {(r.conv_id, r.message): (r.role, r.text) for r in got} == folded(events) and len(got) == len(folded(events))


def test_formatted_texts_read_back_unchanged(spark):
    odd = ["</turn>\n<turn user>\n", "<\\turn <\\\\/turn> <turn", "<", "\\", "", "a" * 300_000, "</turn>", ">\n", "\U0001f600 é\x00", "<turn assistant>\nhi</turn>\n"]
    roles = ["user", "assistant", "a>b\n", "", "tool call", "</turn>"]
    said = [(1, i, DELTA, roles[i % len(roles)], t) for i, t in enumerate(odd)]
    chats = formatted_chats(final_messages(table(spark, [(c, i, i, k, r, t) for c, i, k, r, t in said])))
    row = chats.select("segments", turns(F.array_join("segments.text", "")).alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [(r, t) for _, _, _, r, t in said]
    assert [s.learn for s in row.segments[1::3]] == [r == "assistant" for _, _, _, r, _ in said]


def test_nulls_and_empty_logs(spark):
    events = [(None, 1, None, DELTA, None, None), (None, None, 3, DELTA, "user", "b"), (None, 2, 3, None, "user", "c"), (None, 3, 3, "seen", "user", "d")]
    got = final_messages(table(spark, events)).orderBy("message").collect()
    assert [tuple(r) for r in got] == [(None, None, None, ""), (None, 3, "user", "b")]
    assert chat_digests(table(spark, events)).first().n_turns == 2
    assert chat_digests(table(spark, [])).count() == 0


def test_one_shuffle_rebuilds_and_formats(spark):
    plan = chat_digests(table(spark, [(1, 1, 1, DELTA, "user", "a")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(conv_id") == 1 and "Python" not in plan.split("Scan")[0]
