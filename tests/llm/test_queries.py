"""Test the report queries and corpus pipeline on stored, synthetic and empty datasets."""

import re
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, corpus, prose
from tests.support import assert_rows_equal, rows
from tillstream.llm import queries
from tillstream.session import using_settings

QUERIES_WITH_SQL = {
    queries.quality_verdicts: queries.QUALITY_MEASURES_SQL,
    queries.license_labels: queries.EXACT_LICENSES_SQL,
    queries.secret_spans: queries.SECRET_COUNTS_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.simhash_classes,
    queries.toxicity_scores,
    queries.prose_duplicate_classes,
    queries.piece_ids,
    queries.quality_scores,
    queries.shard_manifest,
    queries.packing_plan,
    corpus_pipeline.run,
]


def write_corpus(spark, data_dir: Path, input_rows: list[tuple]) -> str:
    """Write the documents and an empty labels table to ``data_dir`` and return its path."""
    extra_columns = [
        "length(text) AS n_chars",
        "'mine' AS score",
        "'mine' AS kept",
        "'mine' AS shelf",
    ]
    corpus(spark, input_rows).selectExpr("*", *extra_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(labels_schema.empty_table(), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_tables, query):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'"
        )
        expected = pa.table(connection.sql(QUERIES_WITH_SQL[query]))
    assert_rows_equal(
        query(spark, medium_tables).select(*expected.column_names), rows(expected)
    )


def test_manifest_has_sizes_and_checksums_and_rebalances_only_to_new_shard(
    spark, tmp_path
):
    input_rows = [(n, "é" * n, "site") for n in range(400)] + EDGE_CASE_ROWS
    manifest = rows(
        queries.shard_manifest(spark, write_corpus(spark, tmp_path, input_rows))
    )
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text, _ in input_rows]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "key")
        for doc_id, data in encoded_rows
    ]
    assert_rows_equal([row[:4] for row in manifest], expected)
    assert {
        new_shard for *_, shard, _, new_shard in manifest if new_shard != shard
    } == {40}


def test_secret_spans_are_sorted_by_start_and_pattern_matches_are_hashed(
    spark, tmp_path
):
    # The token is a fake test credential.
    input_rows = [
        (1, '😀 token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"', None),
        (2, None, None),
    ]
    spans_df = queries.secret_spans(spark, write_corpus(spark, tmp_path, input_rows))
    pattern_spans = "assign:2:43,hex:11:43"
    assert_rows_equal(
        spans_df.select("base_sha256", "spans"),
        [
            (
                sha256(pattern_spans.encode()).hexdigest(),
                f"{pattern_spans},entropy:11:43",
            ),
            (sha256().hexdigest(), ""),
        ],
    )


@pytest.mark.parametrize(
    "query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert rows(query(spark, write_corpus(spark, tmp_path, []))) == []


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.toxicity_scores, "toxic", 0, 5),
        (queries.quality_scores, "quality", 2, 4),
    ],
)
def test_classifier_is_accurate_on_held_out_fold_without_label_leakage(
    spark, medium_tables, tmp_path, query, label, fold, folds
):
    true_labels = dict(
        rows(pq.read_table(f"{medium_tables}/labels.parquet").select(["doc_id", label]))
    )
    held_out_ids = {
        n for n in true_labels if zlib.crc32(str(n).encode()) % folds == fold
    }
    flipped_labels = {
        "doc_id": list(true_labels),
        label: [true_labels[n] ^ (n in held_out_ids) for n in true_labels],
    }
    pq.write_table(pa.table(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    scored_rows = rows(query(spark, medium_tables))
    assert_rows_equal(query(spark, str(tmp_path)), scored_rows)
    predictions = {
        row[0]: row[3] for row in scored_rows if row[1] and row[0] in true_labels
    }
    assert predictions.keys() == held_out_ids
    for class_label in (0, 1):
        correct = [
            predictions[n] == class_label
            for n in held_out_ids
            if true_labels[n] == class_label
        ]
        assert sum(correct) >= 0.7 * len(correct)
    assert sum(predictions[n] == true_labels[n] for n in held_out_ids) >= 0.93 * len(
        held_out_ids
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_copies, corpus_pipeline.pack_sequences]
)
def test_stage_shuffles_text_column_only_once(spark, small_tables, capsys, stage):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stage(spark, queries.read_documents(spark, small_tables), small_tables).explain(
            "formatted"
        )
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )


def test_pipeline_applies_every_stage(spark, tmp_path, home):
    # The insult and the password are synthetic test data.
    input_rows = [
        (1, f"{prose(1)}. You are an idiot.", "blog"),
        (2, "spam and eggs " * 40, "blog"),
        (3, prose(3), "blog"),
        (4, prose(3).upper(), "mirror"),
        (5, f"{prose(5)} password=hunter2x", "blog"),
        *(
            (n, f"{prose(n)}\nSubscribe to our newsletter", "shop")
            for n in range(10, 16)
        ),
    ]
    data_dir = write_corpus(spark, tmp_path, input_rows + EDGE_CASE_ROWS)
    packed_df = corpus_pipeline.run(spark, data_dir, home)
    stage_dfs = [
        spark.read.parquet(f"{home}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert all(df.schema == input_df.schema for df in stage_dfs)
    assert [df.count() for df in stage_dfs] == [23, 15, 12, 12]
    expected = [
        (3, prose(3)),
        (5, f"{prose(5)} password=[SECRET]"),
        *((n, prose(n)) for n in (*range(10, 16), 907)),
        (907, prose(908)),
        (None, prose(909)),
    ]
    assert_rows_equal(
        packed_df.filter("NOT doc_id <=> 905").select("doc_id", "text"), expected
    )
    assert all(
        row[3:] == (*CONFLICTING_COLUMNS, len(row[1]), *["mine"] * 3)
        for row in rows(stage_dfs[-1])
    )


def test_resume_skips_completed_stages(spark, tmp_path, home, monkeypatch):
    data_dir = write_corpus(spark, tmp_path, [(1, "text", None)])
    calls = []

    def run_stages(*names: str, resume: bool) -> list[tuple]:
        def make_stage(name: str):
            def append_name(spark, docs, data_dir):
                calls.append(name)
                return docs.selectExpr(f"concat(text, ' {name}') AS text")

            return name, append_name

        monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_stage, names)])
        return rows(corpus_pipeline.run(spark, data_dir, home, resume))

    run_stages("first", resume=True)
    assert run_stages("first", "second", resume=True) == [("text first second",)]
    assert calls == ["first", "second"]
    for names, resume in [(["first"], False), (["new", "second"], True)]:
        with pytest.raises(AnalysisException, match="already exists"):
            run_stages(*names, resume=resume)


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.drop_toxic, range(len(EDGE_CASE_ROWS))),
        (corpus_pipeline.drop_boilerplate, [5, 7, 8, 9, 10, 11]),
        (corpus_pipeline.drop_copies, [0, 3, 4, 5, 6, 7, 9, 11, 12]),
        (corpus_pipeline.mask_secrets, range(len(EDGE_CASE_ROWS))),
    ],
)
def test_standalone_stage_retains_expected_edge_case_rows(spark, tmp_path, stage, kept):
    data_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    input_df = queries.read_documents(spark, data_dir)
    rows_by_key = {row[:3]: row for row in rows(input_df)}
    assert_rows_equal(
        stage(spark, input_df, data_dir),
        [rows_by_key[EDGE_CASE_ROWS[index]] for index in kept],
    )
