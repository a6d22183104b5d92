from tabulon.llm.quotes import conversations

# These messages are made up for the test.
MAILS = [
    (1, "Shall we meet?\nAt noon perhaps.", None),
    (2, "Yes!\n> shall we  meet?\n> At noon perhaps.", None),
    (3, ">> Shall we meet?\n> Yes!\nGood.", None),
    (4, "No.\n> Shall we meet?", None),
    (5, "Other matter", None),
    (6, "> nobody wrote this\nhm", None),
    (7, None, None),
    (8, "> > Other matter\n> cut away", None),
    (9, "> Later\nx", None),
    (10, "Later", None),
    (10, "Later", None),
    (None, "lost", None),
]


def test_reply_order_without_quotes(spark):
    mails = spark.createDataFrame(MAILS, "id long, text string, parent long").repartition(3)
    got = {r.id: (r.conversation_id, r.depth, r.parent, r.text) for r in conversations(mails).collect()}
    assert got == {
        1: (1, 0, None, "Shall we meet?\nAt noon perhaps."),
        2: (1, 1, 1, "Yes!"),
        3: (1, 2, 2, "Good."),
        4: (1, 1, 1, "No."),
        5: (5, 0, None, "Other matter"),
        6: (6, 0, None, "hm"),
        7: (7, 0, None, ""),
        8: (5, 1, 5, ""),
        9: (9, 0, None, "x"),
        10: (10, 0, None, "Later"),
    }
    assert conversations(mails.limit(0)).count() == 0


def test_long_chain(spark):
    mails = [(k, f"message {k}\n> message {k - 1}") for k in range(60)]
    got = conversations(spark.createDataFrame(mails, "id long, text string")).collect()
    assert all((r.conversation_id, r.depth) == (0, r.id) for r in got) and len(got) == 60


def test_repeated_messages_stay_in_their_threads(spark):
    # Made up for the test: every thread begins with the same greeting and has the same answer.
    mails = []
    for k in range(0, 400, 4):
        mails += [(k, "Hello!"), (k + 1, "Hi, what is it?\n> Hello!"), (k + 2, f"Matter {k}\n> Hi, what is it?\n>> Hello!")]
    got = conversations(spark.createDataFrame(mails, "id long, text string")).collect()
    assert len(got) == 300 and all((r.conversation_id, r.depth) == (r.id - r.id % 4, r.id % 4) for r in got)
