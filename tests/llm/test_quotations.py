from random import Random

from tests.builders import plan_of
from tests.llm.samples import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.quotations import link_quotations
from tillhouse.llm.reply_order import compute_reading_order
from tillhouse.storage.scratch import scratch_space

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# This thread and all other messages in this file are synthetic test data.
THREAD = [
    "Where shall we meet on Friday? I can bring the maps.",
    "On Monday, Kim wrote:\n> Where shall we\n> meet on FRIDAY?\n\nAt the station.",
    "> I can bring the maps.\r\nNo need, 2 > 1 of us have some.",
    "Sam wrote:\n> Kim wrote:\n> > Where shall we meet on Friday?\n>\n"
    "> At the station.\nWhich one?\n> At the station.\nNorth?",
    "> Something that nobody here said.\nWho wrote:\nthat?",
    ">> I can bring the maps.\n> No need, 2 > 1 of us have some.",
]


def test_links_replies_reorders_thread_and_strips_quotes(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)] + [
        (2, 9, "user", "> At the station.\nHm.")
    ]
    linked = link_quotations(
        with_conflicting_columns(table(spark, rows * 2, MESSAGE_SCHEMA))
    ).orderBy("conv_id", "position")
    columns = (
        "turn",
        "parent_turn",
        "linked_by_quote",
        "position",
        "depth",
        "quoted_turns",
        "text",
    )
    assert [tuple(row) for row in linked.select(*columns).collect()] == [
        (0, None, False, 0, 0, [], THREAD[0]),
        (1, 0, True, 1, 1, [0], "At the station."),
        (3, 1, True, 2, 2, [1, 0], "Which one?\nNorth?"),
        (4, 3, False, 3, 3, [], "Who wrote:\nthat?"),
        (2, 0, True, 4, 1, [0], "No need, 2 > 1 of us have some."),
        (5, 2, True, 5, 2, [2, 0], ""),
        (9, None, False, 0, 0, [], "Hm."),
    ]


def test_ambiguous_quote_links_to_latest_source_unless_another_matches_more_text(
    spark_at_scale,
):
    texts = [
        "Thanks!\nIt is closed.",
        *["Thanks!"] * 50,
        "> Thanks!\nThanks!",
        "> Thanks!\n> It is closed.",
    ]
    linked = link_quotations(
        table(
            spark_at_scale,
            [(1, n, None, text) for n, text in enumerate(texts)],
            MESSAGE_SCHEMA,
        )
    )
    assert dict(
        linked.filter("linked_by_quote").select("turn", "parent_turn").collect()
    ) == {51: 50, 52: 0}


def test_assigns_positions_to_edge_case_messages(spark):
    long_text = prose(1, 20_000).replace(". ", ".\n")
    rows = [
        (None, None if n > 5 else n // 2, None, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (1, 0, "a", long_text),
        (1, 1, "b", ">" * 5000),
        (1, 2, "c", "> " + long_text.replace("\n", "\n> ") + "\nYes"),
    ]
    linked = (
        link_quotations(table(spark, rows, MESSAGE_SCHEMA))
        .orderBy("conv_id", "position")
        .collect()
    )
    assert [(row.position, row.turn) for row in linked[:8]] == list(
        enumerate([0, 0, 1, 1, 2, 2, None, None])
    )
    assert [(row.parent_turn, row.text) for row in linked[8:]] == [
        (None, long_text),
        (0, ""),
        (0, "Yes"),
    ]
    assert link_quotations(table(spark, [], MESSAGE_SCHEMA)).count() == 0


def test_task_local_linking_matches_distributed_joins(spark_at_scale):
    rng = Random(2)

    def make_message():
        return "\n".join(
            ">" * rng.randrange(4) + prose(n, 1 + n % 4)
            for n in rng.sample(range(12), 4)
        )

    rows = [
        (
            rng.choice([None, 1, 2]),
            rng.choice([None, *range(25)]),
            "user",
            make_message(),
        )
        for _ in range(150)
    ]
    rows += [(3, turn, "user", text) for turn, text in enumerate(THREAD)] * 3
    rows += [(4, turn, None, text) for turn, text in enumerate(EDGE_CASE_TEXTS)] + [
        (5, 0, "user", "Alone.")
    ]
    messages = table(spark_at_scale, rows, MESSAGE_SCHEMA)
    task_local_df = link_quotations(messages)
    distributed_df = link_quotations(messages, task_bytes=1000)
    assert plan_of(task_local_df).count(") Exchange") == 1
    assert sorted(task_local_df.collect(), key=repr) == sorted(
        distributed_df.collect(), key=repr
    )


def test_reading_order_is_depth_first_for_short_and_long_conversations(spark):
    rng, rows, expected = Random(1), [], []

    def visit(message, root, depth):
        expected.append((message, len(expected) - root, depth))
        for reply in [row[1] for row in rows if row[2] == message]:
            visit(reply, root, depth + 1)

    for root, end in ((0, 1), (1, 11), (11, 60), (60, 71)):
        rows += [
            (root, n, rng.randrange(root, n) if n > root else None)
            for n in range(root, end)
        ]
        visit(root, root, 0)
    replies = table(spark, rows, "conversation bigint, message bigint, parent bigint")
    with scratch_space(spark) as scratch:
        assert sorted(
            map(
                tuple,
                compute_reading_order(replies, scratch, task_messages=10).collect(),
            )
        ) == sorted(expected)


def test_conversations_without_quotes_are_unchanged(spark, corpus):
    threads = queries.reply_threads(spark, corpus).select(
        "conv_id", "position", "role", "text"
    )
    assert sorted(threads.collect()) == sorted(
        queries.read_corpus_table(spark, corpus, "conversations").collect()
    )
