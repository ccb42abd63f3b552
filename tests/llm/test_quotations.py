"""Quotation linking on short conversations that are made up for the test."""

from tillpoint.llm.quotations import link_quotations

SCHEMA = "conv_id long, turn long, role string, text string, thread string"


def linked(spark, rows):
    got = link_quotations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)).collect()
    return [(r.conv_id, r.turn, r.reply_to, r.thread, r.text) for r in got]


def test_nested_quotations_find_their_originals(spark):
    rows = [
        (1, 0, "user", "Where is the red book?\nAnd the map?"),
        (1, 1, "user", "Is it raining?"),
        (1, 2, "assistant", "On Monday, Ann wrote:\n> where is  the RED book\nOn the shelf."),
        (1, 3, "assistant", "> Is it raining?\nNo."),
        (1, 4, "user", "> > Where is the red book?\n> On the shelf.\nThanks!"),
        (1, 5, "user", "> nobody wrote this\nHm."),
        (2, 0, "user", "> On the shelf.\nOther conversation"),
    ]
    assert linked(spark, rows) == [
        (1, 0, None, 0, "Where is the red book?\nAnd the map?"),
        (1, 2, 0, 0, "On the shelf."),
        (1, 4, 2, 0, "Thanks!"),
        (1, 1, None, 1, "Is it raining?"),
        (1, 3, 1, 1, "No."),
        (1, 5, None, 5, "Hm."),
        (2, 0, None, 0, "Other conversation"),
    ]


def test_long_chain_and_odd_rows(spark):
    rows = [(1, i, "user", f"> line {i - 1}\nline {i}") for i in range(40)]
    assert {r[3] for r in linked(spark, rows)} == {0}
    odd = [(None, 1, None, None), (3, None, "user", "> a"), (3, 1, "user", ""), (3, 1, "user", ""), (3, 2, "x", "a > b " * 4000)]
    assert len(linked(spark, odd)) == len(odd)
    assert linked(spark, []) == []


def test_passages_find_the_latest_message_that_wrote_them(spark):
    rows = [
        (1, 0, "user", "Shall we go?"),
        (1, 1, "user", "Yes\nBring the map"),
        (1, 2, "user", "Is it far?"),
        (1, 7, "user", "> Is it far?\nYes"),
        (1, 8, "user", "> Yes\nHow far?"),
        (1, 9, "user", "> Yes\n>\n> Bring the map\nWhich one?"),
        (1, 10, "user", "> Yes\n> Bring the map\n> and a line that was changed\nI will."),
        (1, 11, "user", "Yes"),
    ]
    links = {turn: reply_to for _, turn, reply_to, _, _ in linked(spark, rows)}
    assert links == {0: None, 1: None, 2: None, 7: 2, 8: 7, 9: 1, 10: 1, 11: None}
