"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.packing import pack_documents, with_piece_texts
from tillstream.llm.quality_rules import apply_quality_rules
from tillstream.llm.queries import read_documents, toxicity_model
from tillstream.llm.secret_scans import redact_secrets, scan_secrets
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.toxicity import score_toxicity
from tillstream.session import build_session
from tillstream.storage.parquet import store
from tillstream.storage.paths import StoragePath
from tillstream.storage.scratch import IterationMaterializer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the dataset's toxicity model. Null and empty texts are kept."""
    scored_df = score_toxicity(_pack_columns(docs), toxicity_model(spark, sf_dir))
    return _unpack_columns(scored_df.filter(F.col("predicted") == 0), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip lines repeated within a source; drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts are dropped as too short. Documents with a null source form one group.
    """
    valid_df = apply_quality_rules(_pack_columns(docs)).filter("kept")
    return _update_char_count(
        _unpack_columns(valid_df.withColumn("text", F.col("clean_text")), docs)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ID in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every text. No rows are dropped, and null texts stay null."""
    return _update_char_count(
        _unpack_columns(redact_secrets(scan_secrets(_pack_columns(docs))), docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its text and position in a 2,048-word sequence.

    A null or empty text yields one empty piece. Input columns other than ID, text and source are dropped.
    """
    return with_piece_texts(pack_documents(docs), docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_boilerplate),
    ("simhash_near_dedup", drop_copies),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, home: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    If ``home`` is set, each stage's output is saved there under the stage name. Otherwise outputs
    go to the shared checkpoint directory and do not outlive the Spark application.

    With ``resume``, skip the leading stages already completed in ``home`` by an earlier run on the
    same data. Output is never overwritten, so delete an incomplete stage's directory first.
    """
    docs = read_documents(spark, sf_dir)
    materializer = IterationMaterializer(spark)
    for name, stage in STAGES:
        if not home:
            docs = materializer.advance(stage(spark, docs, sf_dir))
        elif resume and StoragePath(spark, f"{home}/{name}/_SUCCESS").exists():
            docs = spark.read.parquet(f"{home}/{name}")
        else:
            docs = store(stage(spark, docs, sf_dir), f"{home}/{name}")
            resume = False
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("home", help="a new folder for the table of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="go on after the finished stages"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.home, args.resume)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest non-text columns in a struct to avoid name collisions."""
    passthrough_struct = F.struct(docs["*"]).dropFields("text")
    return docs.select("doc_id", "text", "source", passthrough_struct.alias("shelf"))


def _unpack_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the original columns of ``docs``, using the current text from ``rows``."""
    columns = (
        F.col("text") if name == "text" else F.col("shelf")[name]
        for name in docs.columns
    )
    return rows.select(*columns).toDF(*docs.columns)


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
