"""The messages in these tests are made up."""
from slotflow.llm.threads import conversations, quote_levels, without_quotes


def test_quote_levels_and_own_text():
    text = "Yes.\n\nOn Monday, Ana wrote:\n> Shall we?\n> > Old  point\n>> older\nThanks"
    assert [level for level, _ in quote_levels(text)] == [0, 0, 0, 1, 2, 2, 0]
    assert without_quotes(quote_levels(text)) == "Yes.\n\nThanks"


def test_replies_are_linked_through_quotes(spark):
    rows = [(1, 10, "Who brings the boat?\nI can not."), (2, 11, "I do.\n\n> who brings the\n> boat? I can not."),
            (3, 12, "Good!\n> I do.\n>\n> > Who brings the boat? I can not."), (4, 13, "> I do.\nAt noon."),
            (5, 9, "> I do.\nbefore it was said"), (6, 14, None), (7, 15, ""), (8, 16, "I do."), (None, 1, "> I do."),
            (9, 17, "a\n> Good!")]
    got = {r.message_id: (r.conversation_id, r.depth, r.reply_to, r.text)
           for r in conversations(spark.createDataFrame(rows, "message_id int, sent int, text string")).collect()}
    assert got == {1: (1, 0, None, "Who brings the boat?\nI can not."), 2: (1, 1, 1, "I do."), 3: (1, 2, 2, "Good!"),
                   4: (1, 2, 2, "At noon."), 5: (5, 0, None, "before it was said"), 6: (6, 0, None, None), 7: (7, 0, None, ""),
                   8: (8, 0, None, "I do."), 9: (1, 3, 3, "a")}


def linked(spark, texts):
    rows = [(k, k, text) for k, text in enumerate(texts)]
    found = conversations(spark.createDataFrame(rows, "message_id int, sent int, text string")).collect()
    return {r.message_id: r.reply_to for r in found}


def test_parts_of_passages_and_nested_quotes_are_linked(spark):
    texts = ["The boat leaves at nine. Bring a coat! The pier\nis behind the old mill. Do not be late.",
             "> Bring a coat!\nWhich one?", "> is behind the old mill. Do not be late.\nI know it.",
             "> The boat leaves at nine. Bring\n> a coat!\nFine.", "> > Which one?\nThe blue one.",
             "> This was sent elsewhere and is long.\n> > I know it.\nGood.", "> An unknown text that ends alike. Fine.\nNo link."]
    assert linked(spark, texts) == {0: None, 1: 0, 2: 0, 3: 0, 4: 1, 5: 2, 6: None}


def test_long_chains_and_empty_table(spark):
    rows = [(k, k, f"message number {k}" + (f"\n> message number {k - 1}" if k else "")) for k in range(70)]
    got = conversations(spark.createDataFrame(rows, "message_id int, sent int, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.depth) for r in got} == {(k, 0, k) for k in range(70)}
    assert conversations(spark.createDataFrame([], "message_id int, sent int, text string")).count() == 0


def test_copies_are_told_apart_by_what_they_quote(spark):
    texts = ["Shall we row?", "Shall we sail?", "Yes.\n\n> Shall we row?", "Yes.\n\n> Shall we sail?",
             "When?\n\n> Yes.\n>\n> > Shall we sail?", "Where?\n\n> Yes.\n>\n> > Shall we row?", "Who?\n\n> Yes."]
    assert linked(spark, texts) == {0: None, 1: None, 2: 0, 3: 1, 4: 3, 5: 2, 6: 2}
