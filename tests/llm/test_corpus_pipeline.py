from collections import Counter

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
)
from tillhouse.storage.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The low-quality texts and the password are synthetic test data.
    low_quality_texts = [prose(n).replace(" ", " ### ") for n in range(300, 330)]
    secret_text = f"{prose(999)} password=n0tAr3alOne {prose(998)}"
    texts = [
        *map(prose, range(300)),
        *low_quality_texts,
        prose(0),
        f"{prose(1)} indeed",
        secret_text,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, "en", "ab"[n % 2], len(text or "")) for n, text in enumerate(texts)
    ]
    rows += [rows[2], (None, prose(997), None, None, None)]
    table(
        spark, [(n, int(n < 300), 0) for n in range(330)], LABEL_SCHEMA
    ).write.parquet(str(tmp_path / "labels.parquet"))

    results = [with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered, deduplicated, redacted, mixed, packed = (
        result.collect() for result in results
    )

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(300), 2, 330, 331, 332, None]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(300), 332, None]
    )
    expected = secret_text.replace("n0tAr3alOne", "[SECRET]")
    assert [(row.text, row.n_chars) for row in set(redacted) - set(deduplicated)] == [
        (expected, len(expected))
    ]
    assert set(mixed) <= set(redacted) and len(redacted) == len(deduplicated)
    source_counts = Counter(row.source for row in mixed)
    assert (
        source_counts["a"] == 302
        and source_counts[None] == 2
        and 147 <= source_counts["b"] <= 151
    )
    assert Counter(
        segment.doc_id for segment in packed if segment.start == 0
    ) == Counter(row.doc_id for row in mixed)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        table(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
