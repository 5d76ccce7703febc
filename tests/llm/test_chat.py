import hashlib
import time

from deedframe.llm import chat
from deedframe.llm.chat import conversation_digests, message_events, read_turn, render_conversations, render_turn

EVENTS = "conversation long, message long, sequence long, event string, role string, text string"


def test_events_fold_into_final_messages(spark):
    # Made-up event log.
    log = [
        (1, 0, 0, "message", "user", "Hi"),
        (1, 1, 1, "message", "assistant", ""),
        (1, 1, 3, "delta", None, "there"),
        (1, 1, 2, "delta", None, "Hello "),
        (1, 0, 4, "edit", None, "Hi!"),
        (1, 1, 5, "regenerate", None, ""),
        (1, 1, 6, "delta", None, "Good day"),
        (1, 2, 7, "message", "user", "oops"),
        (1, 2, 8, "delete", None, None),
        (2, 0, 0, "message", "assistant", "Alone"),
    ]
    rows = render_conversations(spark.createDataFrame(log[::-1], EVENTS)).collect()
    turns = {(r.conversation, r.turn): read_turn(r.formatted) for r in rows}
    assert turns == {(1, 0): ("user", "Hi!"), (1, 1): ("assistant", "Good day"), (2, 0): ("assistant", "Alone")}
    for r in rows:
        masked = r.formatted[r.loss_start : r.loss_start + r.loss_length]
        assert masked == (turns[r.conversation, r.turn][1] if r.role == "assistant" else "")


def test_marks_inside_texts_are_restored():
    for text in ["</turn>", "\\</turn>", "\\\\<turn x>\n", "a\\", "\\", "\n</turn>\n<turn user>\n", ""]:
        for role in ["user", "a>b\n%3E", ""]:
            assert read_turn(render_turn(role, text, True)[0]) == (role, text)


def test_digests_cover_all_rows(spark):
    rows = [(1, 1, "assistant", "B"), (1, 0, "user", None), (1, 0, "user", None), (1, None, None, "x"), (2, 0, "assistant", "\u00e9</turn>")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(render_conversations(message_events(table))).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert (got[1].n_turns, got[1].turns_sha256) == (4, digest("\nx\nuser\n\nuser\n\nassistant\nB\n"))
    assert (got[2].loss_chars, got[2].loss_sha256) == (8, digest("\u00e9</turn>"))
    assert conversation_digests(render_conversations(message_events(table.limit(0)))).count() == 0


def test_long_runs_of_backslashes_take_linear_time():
    started = time.time()
    for text in ("\\" * 500_000, "\\" * 500_000 + "<turn", "\\x</turn>" * 50_000):
        assert chat.unescape(chat.escape(text)) == text
    assert time.time() - started < 10
