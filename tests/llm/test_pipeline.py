"""The documents, and the stand-ins for insults in them, are made up for the tests."""

import random
from array import array

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from spendlake.llm import recipe
from spendlake.llm.tokens import Vocabulary
from spendlake.sources.scratch import materialize_to_parquet
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, make_random_words


def write_export(
    export_dir, texts: dict, toxic_ids: set, benchmark_items: list[str]
) -> str:
    def write_table(name: str, **columns) -> None:
        column_types = {
            column: pa.string() if column == "text" else pa.int64()
            for column in columns
        }
        pq.write_table(
            pa.table(columns, pa.schema(column_types)), export_dir / f"{name}.parquet"
        )

    lengths = [text and len(text) or 0 for text in texts.values()]
    write_table(
        "documents", doc_id=list(texts), text=list(texts.values()), n_chars=lengths
    )
    write_table(
        "labels",
        doc_id=list(texts),
        toxic=[int(doc_id in toxic_ids) for doc_id in texts],
    )
    write_table(
        "benchmark", item_id=list(range(len(benchmark_items))), text=benchmark_items
    )
    return str(export_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(16)
    texts = {doc_id: " ".join(make_random_words(rng, 100)) for doc_id in range(200)}
    toxic_ids = set(range(100, 140))
    benchmark_item = " ".join(make_random_words(rng, 20))
    boilerplate = "\nhome\nabout\ncontact"
    texts |= {doc_id: texts[doc_id] + " grr" * 4 for doc_id in toxic_ids}
    texts |= {
        1: texts[1] + boilerplate,
        2: texts[2] + boilerplate,
        3: texts[1] + boilerplate,
        5: texts[4] + " more",
    }
    texts |= {
        6: f"{texts[6]} {benchmark_item}",
        **dict(enumerate(EDGE_CASE_TEXTS, 300)),
    }
    export_dir = write_export(tmp_path, texts, toxic_ids, [benchmark_item])

    docs_df = samples.with_clashing_columns(
        recipe.table(spark, export_dir, "documents")
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = set(texts)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [toxic_ids, {3}, {5}, {6}], strict=True
    ):
        docs_df = materialize_to_parquet(stage(spark, docs_df, export_dir), name)
        rows_by_id, expected_ids = {
            row.doc_id: row for row in docs_df.collect()
        }, expected_ids - removed_ids
        assert (rows_by_id.keys(), docs_df.dtypes) == (
            expected_ids,
            expected_dtypes,
        ), name
    assert rows_by_id[2].text == texts[2].removesuffix(boilerplate) and rows_by_id[
        2
    ].n_chars == len(rows_by_id[2].text)

    tokenizer = Vocabulary.from_file().tokenizer
    tokens_by_doc = {}
    for segment in sorted(packing_stage(spark, docs_df, export_dir).collect()):
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            array("I", segment.token_ids)
        )
    decoded = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded == {doc_id: row.text or "" for doc_id, row in rows_by_id.items()}


def test_empty_export_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_export(tmp_path, {}, set(), [])).collect()
        == []
    )
