"""Shared lines against a plain count over all documents."""

import random

import pytest

from touchline.llm.line_dedup import drop_shared_lines, suspected_lines

BLANK = " \t\n\v\f\r"
SCHEMA = "doc_id bigint, text string, lines int, n_lines string, key int, row int"


def plain(rows):
    """The same rule with dictionaries, for small made-up tables."""
    def key(line):
        k = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANK))
        return k if len(k) >= 10 else None

    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) is None or len(holders[key(x)]) < 2
                or doc_id == min(holders[key(x)], key=lambda d: (d is None, d or 0))]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def made_up_rows():
    rng = random.Random(3)
    lines = [f"line number {i} of many" for i in range(40)] + [
        "short", "", "  ", "éééééééééé", "ééééééééé", " padded line here ", "日本語" * 4]
    rows = []
    for i in range(150):
        picks = [rng.choice(lines) for _ in range(rng.randrange(1, 9))]
        picks = [rng.choice([x, x.upper(), f"\t{x} \r"]) for x in picks]
        rows.append((i, "\n".join(["Terms apply to all readers", *picks]), 1, "x", 2, 3))
    rows += [(200, None, 1, None, None, None), (201, "", 1, "x", 2, 3), rows[5], rows[5],
             (None, "Only in rows without an id", 1, "x", 2, 3),
             (None, "Only in rows without an id\nterms apply to all readers", 1, "x", 2, 3),
             (202, "one very long line " * 20_000, 1, "x", 2, 3),
             (203, "One very long line " * 20_000 + "\n", 1, "x", 2, 3)]
    return rows


@pytest.mark.parametrize("bits", [0.1, 16])
def test_equals_a_plain_count(spark, bits):
    """A filter that is far too small gives the same result."""
    rows = made_up_rows()
    out = drop_shared_lines(spark.createDataFrame(rows, SCHEMA).repartition(7), bits)
    assert out.columns == ["doc_id", "text", "n_lines", "key", "row", "lines"]
    got = sorted(((r.doc_id, r.text, *r.lines) for r in out.collect()), key=repr)
    assert got == plain(rows)


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_few_unique_lines_are_suspected(spark):
    """Also with shards of their own size; every shared line is suspected."""
    rows = spark.range(40_000).selectExpr("id AS doc_id", "cast(concat_ws('\\n', concat('only line of ', "
                                          "id), concat('line of two: ', id div 2)) AS binary) AS text")
    found = suspected_lines(rows.repartition(5, "doc_id")).collect()
    assert 40_000 <= len(found) < 40_400
    assert len({r.doc_id for r in found}) == 40_000
