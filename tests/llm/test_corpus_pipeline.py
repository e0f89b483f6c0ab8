import random

import corpus_pipeline
from paylens.llm.storage import stored
from paylens.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    apply_random_edits,
    edge_case_texts,
    random_text,
    table,
    with_clashing_columns,
)

# A synthetic benchmark item.
BENCHMARK_TEXT = random_text(900, 30)


def benchmark(spark):
    return create_local_dataframe(
        spark, [(1, BENCHMARK_TEXT), (2, None)], "item_id bigint, text string"
    )


def test_each_stage_removes_only_expected_documents(spark, data_folder):
    original = random_text(10, 400)
    footer = "\nAll rights reserved"
    rows = [
        *edge_case_texts(),
        (10, original + footer),
        (11, random_text(11) + footer, None),
        (12, original + footer),
        (13, " ".join(apply_random_edits(random.Random(0), original.split(), 3))),
        (14, f"{random_text(14)} {BENCHMARK_TEXT}"),
        (15, random_text(15)),
        (15, random_text(15)),
        (None, random_text(16)),
        *((n, random_text(n)) for n in range(20, 30)),
    ]
    docs = input_docs = with_clashing_columns(table(spark, rows))
    folder = data_folder(benchmark=benchmark(spark))
    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_docs, docs = docs, stored(stage(spark, docs, folder), name)
        assert docs.dtypes == input_docs.dtypes
        removed_df = previous_docs.select("doc_id").exceptAll(docs.select("doc_id"))
        removed_ids_by_stage[name] = sorted(row.doc_id for row in removed_df.collect())
    assert removed_ids_by_stage == {
        "quality_rules": [-3, -2, -1, 0, 1, 2, 3, 4, 6, 7, 8],
        "line_dedup": [12],
        "near_dedup": [13, 15],
        "decontamination": [14],
    }
    retained_by_id = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert retained_by_id[11] == (random_text(11), len(random_text(11)))
    segments = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {segment.doc_id for segment in segments} == set(retained_by_id)


def test_fully_filtered_corpus_produces_no_sequences(spark, data_folder):
    folder = data_folder(
        documents=table(spark, [(1, None)]), benchmark=benchmark(spark)
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
