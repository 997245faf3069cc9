import pyarrow as pa
import pytest

import corpus_pipeline
from tests.build import count_rows, create_df, values
from tests.llm.build import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_toxicity import labels, make_text
from tripmill.runtime import materialize

QUESTION = generate_text(-1234567, 25)
DUPLICATE_DOCS = [
    (700, make_text(1)),
    (701, make_text(1).replace(" ", "\n")),
    (702, generate_text(9999, 3000)),
    (703, generate_text(9999, 3001)),
]
CONTAMINATED_DOC = (800, f"{generate_text(800, 50)}. {QUESTION.title()}")
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def default_batches(spark):
    yield
    spark.conf.unset(BATCH_SETTING)


def write_test_corpus(spark, folder, rows):
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    labels(spark, [(n, int(n % 5 == 0)) for n in range(0, 600, 2)]).write.parquet(
        str(folder / "labels.parquet")
    )
    create_df(
        spark, "item_id long, text string", [(1, QUESTION.title())]
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    folder = write_test_corpus(
        spark,
        tmp_path,
        [
            *((n, make_text(n)) for n in range(600)),
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            *EDGE_CASE_ROWS,
        ],
    )
    docs, removed_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder))
        assert filtered_df.schema == docs.schema
        removed_ids.append(
            sorted(
                row[0]
                for row in (count_rows(docs) - count_rows(filtered_df)).elements()
            )
        )
        docs = filtered_df
    assert removed_ids == [
        list(range(0, 600, 5)),
        [700, 701, 703, 902, 903, 905],
        [800],
    ]
    assert values(
        corpus_pipeline.run(spark, folder).filter("piece = 0"), "doc_id"
    ) == values(docs, "doc_id")


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_pipeline_handles_empty_or_all_null_corpus(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_test_corpus(spark, tmp_path, rows)
    ).count() == len(rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_limits_arrow_batch_size(spark, tmp_path, stage):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    folder = write_test_corpus(spark, tmp_path, [(1, "One text")])
    stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat('a', 10000) AS text"
    )
    assert (
        max(values(texts_df.mapInArrow(get_batch_sizes, "size long"), "size"))
        <= 2 * 2**20
    )


@pytest.mark.parametrize("limit", [None, "1000"])
def test_run_restores_arrow_batch_size_setting(spark, tmp_path, limit):
    if limit:
        spark.conf.set(BATCH_SETTING, limit)
    corpus_pipeline.run(spark, write_test_corpus(spark, tmp_path, [(1, "One text")]))
    assert spark.conf.get(BATCH_SETTING, None) == limit


def test_packing_is_independent_of_arrow_batch_size(spark):
    def pack_with_batch_limit(limit):
        spark.conf.set(BATCH_SETTING, limit)
        return count_rows(corpus_pipeline.pack_sequences(spark, docs, "").drop("ids"))

    docs = documents(spark, [(n, " a" * (399 if n < 50 else 623)) for n in range(100)])
    chunks = pack_with_batch_limit(2000)
    assert chunks == pack_with_batch_limit(2**26)
    assert len({chunk[4] for chunk in chunks}) == 50


def test_cli_writes_assembled_sequences(spark, tmp_path):
    folder = write_test_corpus(spark, tmp_path, [(1, " a" * 1500), (3, " b" * 500)])
    corpus_pipeline.main([folder, f"{folder}/sequences"])
    sequences = (
        spark.read.parquet(f"{folder}/sequences")
        .select("length", "doc_ids", "offsets")
        .collect()
    )
    assert sorted(map(tuple, sequences)) == [(978, [3, 1], [0, 501]), (1024, [1], [0])]
