"""Reconstruct reply threads from messages that quote each other, as in email and forums, and strip the quotes.

Lines and sentences are normalised and hashed, both for each quote level and for each message's unquoted text.
An as-of join finds the latest earlier source of each quoted passage, so very common passages cause no join
fan-out. Only the hashes of quotes are shuffled, never the quoted text.

A conversation that fits in one task is shuffled once and joined locally. Oversized conversations use distributed
joins, which produce the same result.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    is_run_start,
    from_lists,
    counts_to_offsets,
    offsets_to_parent_indices,
)
from tillhouse.llm.quote_levels import strip_quotes, passages, extract_quoted_passages
from tillhouse.llm.reply_order import (
    MAX_TASK_MESSAGES,
    compute_reading_order,
    compute_tree_positions,
)
from tillhouse.llm.text import sanitize_text
from tillhouse.llm.tiles import iter_complete_groups
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import as_of_join, add_running_totals
from tillhouse.storage.scratch import materialize, scratch_space

# Conversations up to this size are linked in a single task. Message size is text bytes plus a fixed overhead.
MAX_TASK_BYTES = 8 << 20
_MESSAGE_OVERHEAD_BYTES = 128
_MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text")
_LINK_COLUMNS = (
    "parent_turn",
    "linked_by_quote",
    "position",
    "depth",
    "quote_levels",
    "quoted_turns",
)


def link_quotations(
    messages: DataFrame,
    task_messages: int = MAX_TASK_MESSAGES,
    task_bytes: int = MAX_TASK_BYTES,
) -> DataFrame:
    """Deduplicate messages and link each to its parent. Reads only ``conv_id``, ``turn``, ``role`` and ``text``.

    - ``text`` is the message body without quotes and their attribution lines. Null becomes an empty string.
    - ``parent_turn`` is the turn it replies to: the earlier message in the conversation that contributed the most
      text to its outermost resolvable quote level, with ties going to the latest. If ``linked_by_quote`` is false,
      no quote was resolved and the parent defaults to the previous message.
    - ``position`` and ``depth`` locate it in the reply tree; sorting by ``position`` gives the reading order.
    - ``quoted_turns`` lists each resolved level's source turn, outermost first; ``quote_levels`` counts all levels.

    Null turns sort last, and messages that share a turn are ordered by a hash of their content. Messages with a
    null ``conv_id`` form one conversation. Texts and conversations may be of any length: ``task_bytes`` and
    ``task_messages`` limit how much one task links and orders, and do not affect the result.
    """
    rows = messages.select(*_MESSAGE_COLUMNS, F.struct("conv_id").alias("scope"))
    total_bytes = F.sum(
        F.zeroifnull(F.octet_length("text")).cast("bigint") + _MESSAGE_OVERHEAD_BYTES
    )
    oversized_keys = materialize(
        rows.groupBy("scope")
        .agg(total_bytes.alias("size"))
        .where(F.col("size") > task_bytes)
        .drop("size")
    )
    if oversized_keys.isEmpty():
        return _link_within_partitions(_parsed(rows))
    regular, oversized = (
        _parsed(lookup(rows, oversized_keys, "scope", how))
        for how in ("left_anti", "left_semi")
    )
    return _link_within_partitions(regular).unionByName(
        _link_by_joins(oversized, task_messages)
    )


def _parsed(messages: DataFrame) -> DataFrame:
    """Strip quotes from ``text`` and add ``digest``, unquoted passages (``written``) and ``quoted`` ones by level."""
    digest = F.unhex(F.md5(F.to_json(F.struct(*_MESSAGE_COLUMNS))))
    return (
        messages.withColumns({"digest": digest, "text": sanitize_text("text")})
        .withColumns(
            {"quoted": extract_quoted_passages("text"), "text": strip_quotes("text")}
        )
        .withColumn("written", passages(F.col("text"))["passage"])
    )


def _link_within_partitions(parsed: DataFrame) -> DataFrame:
    turn_type = parsed.schema["turn"].dataType.simpleString()
    types = (turn_type, "boolean", "bigint", "bigint", "int", f"array<{turn_type}>")
    schema = [
        parsed.select(*_MESSAGE_COLUMNS).schema.toNullable().toDDL(),
        *map(" ".join, zip(_LINK_COLUMNS, types, strict=True)),
    ]
    return (
        parsed.drop("scope")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "digest")
        .withColumn("conversation", F.xxhash64("conv_id"))
        .mapInArrow(_link_batches, ", ".join(schema))
    )


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate and link complete conversations. Messages must be sorted and are identified by row index."""
    for raw_batch, _ in iter_complete_groups(batches, ["conversation"]):
        batch = raw_batch.filter(
            is_run_start(raw_batch["digest"].to_numpy(zero_copy_only=False))
        )
        quoting_rows, source_rows = _resolve_quote_levels(batch)
        resolved_counts = np.bincount(quoting_rows, minlength=len(batch))
        is_first = is_run_start(batch["conversation"].to_numpy())
        parents = np.arange(len(batch)) - 1
        parents[resolved_counts > 0] = source_rows[is_run_start(quoting_rows)]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _MESSAGE_COLUMNS},
                "parent_turn": batch["turn"].take(pa.array(parents, mask=is_first)),
                "linked_by_quote": resolved_counts > 0,
                **compute_tree_positions(
                    len(batch), np.flatnonzero(~is_first), parents[~is_first]
                ),
                "quote_levels": batch["quoted"].value_lengths(),
                "quoted_turns": pa.ListArray.from_arrays(
                    counts_to_offsets(resolved_counts), batch["turn"].take(source_rows)
                ),
            }
        )


def _resolve_quote_levels(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the quoting row and the source row with the most matched text for each resolvable level, in order."""
    conversations = batch["conversation"].to_numpy()
    levels = batch["quoted"].flatten()
    quoting_rows = np.repeat(np.arange(len(batch)), batch["quoted"].value_lengths())
    hashes, offsets = from_lists(batch["written"])
    originals = pd.DataFrame(
        {
            "passage": hashes,
            "row": offsets_to_parent_indices(offsets),
            "source": offsets_to_parent_indices(offsets),
        }
    )
    quotes = pa.RecordBatch.from_struct_array(levels.flatten()).to_pandas()
    quotes["level"] = np.repeat(np.arange(len(levels)), levels.value_lengths())
    quotes["row"] = quoting_rows[quotes["level"]]
    for side in (quotes, originals):
        side["key"] = side["passage"] ^ conversations[side["row"]]

    matches = pd.merge_asof(
        quotes, originals, on="row", by="key", allow_exact_matches=False
    )
    match_sizes = matches.groupby(["level", "source"], as_index=False)["size"].sum()
    best_matches = match_sizes.sort_values(["level", "size", "source"]).drop_duplicates(
        "level", keep="last"
    )
    return quoting_rows[best_matches["level"]], best_matches["source"].to_numpy(
        np.int64
    )


def _link_by_joins(parsed: DataFrame, task_messages: int) -> DataFrame:
    """Link conversations of any size with distributed joins. Message text is shuffled only once, at the end."""
    hashed = parsed.select("digest", "scope", "turn", "written", "quoted")
    with scratch_space(parsed.sparkSession) as scratch:
        deduplicated = scratch.materialize(hashed.dropDuplicates(["digest"]))
        with_totals = add_running_totals(
            deduplicated,
            ["scope", F.asc_nulls_last("turn"), "digest"],
            {"message": F.lit(1)},
        )
        numbered = scratch.materialize(with_totals.drop("message_overall"))
        roots = numbered.groupBy("scope").agg(F.min("message").alias("conversation"))
        with_sources = lookup(numbered, roots, "scope").join(
            _find_quote_sources(numbered), "message", "left"
        )
        previous = F.when(
            F.col("message") > F.col("conversation"), F.col("message") - 1
        )
        replies = scratch.materialize(
            with_sources.select(
                "digest",
                "conversation",
                "message",
                F.coalesce(F.col("sources")[0]["message"], previous).alias("parent"),
                F.size("quoted").alias("quote_levels"),
                F.coalesce("sources.turn", F.array()).alias("quoted_turns"),
            )
        )
        parent_turns = numbered.select("message", "turn").toDF("parent", "parent_turn")
        with_positions = lookup(replies, parent_turns, "parent").join(
            compute_reading_order(replies, scratch, task_messages), "message"
        )
        threads = materialize(
            with_positions.withColumn("linked_by_quote", F.size("quoted_turns") > 0)
        )

    bodies = parsed.select("digest", *_MESSAGE_COLUMNS).dropDuplicates(["digest"])
    return bodies.join(threads, "digest").select(*_MESSAGE_COLUMNS, *_LINK_COLUMNS)


def _find_quote_sources(numbered: DataFrame) -> DataFrame:
    """For each ``message`` with a resolvable quote, return each level's source message and turn, outermost first."""
    join_key = F.xxhash64("scope", "passage").alias("key")
    levels = numbered.select(
        "scope", "message", F.posexplode("quoted").alias("level", "passages")
    )
    quotes = levels.select("*", F.inline("passages")).select(
        join_key, "message", "level", "size"
    )
    # Offset by one so that a passage only matches quotes in later messages.
    originals = numbered.select("*", F.explode("written").alias("passage")).select(
        join_key,
        (F.col("message") + 1).alias("message"),
        F.col("message").alias("source"),
    )
    matches = as_of_join(quotes, originals, "key", "message", "source").where(
        F.col("source").isNotNull()
    )
    match_sizes = matches.groupBy("message", "level", "source").agg(
        F.sum("size").alias("size")
    )
    best_matches = match_sizes.groupBy("message", "level").agg(
        F.max(F.struct("size", "source"))["source"].alias("source")
    )
    with_turns = lookup(
        best_matches,
        numbered.select(F.col("message").alias("source"), "turn"),
        "source",
    )
    source = F.struct("level", F.col("source").alias("message"), "turn")
    return with_turns.groupBy("message").agg(
        F.array_sort(F.collect_list(source)).alias("sources")
    )
