"""Formatted chats read back exactly; the turns are made up, with control strings in them."""

import hashlib
import random
from collections import defaultdict

from touchline.llm.chat_format import END, SEP, START, chat_digests, format_chats

BITS = [START, SEP, END, "<s>", "</s>", "[INST]", "[/INST]", "<\\s>", "<\\\\|im_end|>", "<", "[", "\\",
        "|im_sep|>", "\n", "hello", "é", "👍", " ", "$1", "<</SYS>>"]
SCHEMA = "conv_id bigint, turn bigint, role string, text string, turns int, merged int"


def made_up_rows():
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 9)):
            text = "".join(rng.choice(BITS) for _ in range(rng.randrange(0, 9)))
            role = rng.choice(["user", "assistant", "assistant", "system", None, "", "a<|im_sep|>b"])
            rows.append((conv, turn, role, text, 1, 2))
    rows += [(100, 1, "user", None, 1, 2), (100, 1, "user", "tie", 1, 2), (100, None, "user", "x", 1, 2),
             rows[0], rows[0], (None, 1, "assistant", "no conversation", 1, 2),
             (101, 1, "assistant", "long " * 50_000, 1, 2)]
    return rows


def test_round_trip(spark):
    rows = made_up_rows()
    talks = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for conv, turns in talks.items():
        turns.sort()
        loss = "".join(t[3] for t in turns if t[2] == "assistant")
        want[conv] = (len(turns), digest("".join(f"{t[2]}\n{t[3]}\n" for t in turns)), len(loss),
                      digest(loss))
    out = format_chats(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert {r.conv_id: tuple(r)[1:5] for r in chat_digests(out).collect()} == want


def test_neighbours_of_one_role_are_merged(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "<s>a"), (1, 3, "assistant", "c")]
    row = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
                       ).first()
    assert row.formatted == (f"{START}user{SEP}<\\s>a{END}{START}assistant{SEP}b{SEP}c{END}")
    assert [s.text for s in row.segments if s.learned] == ["b", "c"]


def test_empty_table(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
