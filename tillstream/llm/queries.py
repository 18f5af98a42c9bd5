"""Report queries that apply each corpus operator to the ``documents`` table in a data directory.

Classifiers are trained on the directory's ``labels`` table, with one fold held out for
evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.columns import to_hex, text_or_empty
from tillstream.llm.license_scans import scan_licenses
from tillstream.llm.packing import pack_documents
from tillstream.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from tillstream.llm.rule_ensemble import fit_rule_ensemble, score_quality
from tillstream.llm.secret_scans import ENTROPY, SECRET_PATTERNS, scan_secrets
from tillstream.llm.sentence_pieces import PieceModel, encode
from tillstream.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from tillstream.llm.simhash import cluster_near_duplicates
from tillstream.llm.spot_signatures import cluster_by_spot_signatures
from tillstream.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillstream.llm.training import in_fold
from tillstream.sources.tables import read_table
from tillstream.storage.paths import StoragePath

DOCUMENTS, LABELS = "documents", "labels"

# (holdout fold, number of folds) for each classifier.
TOXICITY_HOLDOUT = (0, 5)
QUALITY_HOLDOUT = (2, 4)

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SHARDS = 40

# Storage overhead per record in bytes, excluding the text.
RECORD_OVERHEAD = 16

_BYTES_PER_TASK = 2 * 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file to avoid running on one core."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    table_path = StoragePath(spark, f"{data_dir}/{DOCUMENTS}.parquet")
    if (
        table_path.is_file()
        and _BYTES_PER_TASK < (size := table_path.size()) <= _ROW_GROUP_BYTES
    ):
        num_partitions = min(
            size // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
        )
        return documents.repartition(num_partitions, "doc_id")
    return documents


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near-duplicates."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on a data directory, excluding the holdout fold."""
    labels = read_table(spark, data_dir, LABELS).filter(~in_fold(*TOXICITY_HOLDOUT))
    return fit_toxicity(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the number of contributing clauses."""
    scored = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    held_out = in_fold(*TOXICITY_HOLDOUT).alias("held_out")
    n_clauses = F.size("clauses").alias("n_clauses")
    return scored.select("doc_id", held_out, "score", "predicted", n_clauses)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and filter flags."""
    results = apply_quality_rules(read_documents(spark, data_dir))
    result_cols = (
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )
    return results.select("doc_id", *METRIC_COLUMNS, *result_cols)


QUALITY_MEASURES_SQL = r"""
WITH split AS (
  SELECT doc_id, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
         [line FOR line IN string_split(body, chr(10))
          IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
runs AS (
  SELECT doc_id, start, list(word) OVER (
    PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
  FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)),
repeated AS (
  SELECT doc_id, start FROM runs WHERE len(run) = 8
  QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
  SELECT doc_id, count(DISTINCT place) AS places
  FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def prose_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the minimum id among documents with near-duplicate prose."""
    return cluster_by_spot_signatures(read_documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, for exact phrase matches and for all matches."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    matches = F.col("licenses")
    exact_matches = F.filter(matches, lambda match: match.exact)

    def format_labels(license_matches: Column) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(license_matches["label"])), ","
        )

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(exact_matches).cast("long").alias("n_base"),
        F.array_min(exact_matches["start"]).alias("first_word"),
        F.array_max(exact_matches["start"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("score"),
    )


EXACT_LICENSES_SQL = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents),
phrases (phrase, label) AS (VALUES
  (['under', 'the', 'mit', 'license'], 'mit'),
  (['apache', 'license', 'version', '2'], 'apache-2'),
  (['cc', 'by', 'nc'], 'cc-by-nc')),
runs AS (
  SELECT doc_id, start, word, list(word) OVER (
    PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
  FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)),
places AS (
  SELECT doc_id, start, label
  FROM runs JOIN phrases ON word = phrase[1] AND run[1:len(phrase)] = phrase)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY ALL
"""


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text.

    By default, the model is loaded from the directory set in ``TOKENIZER_DIR``.
    """
    model = PieceModel.load(
        model_path or f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"
    )
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encode(texts, model, verify=True).select(
        "doc_id", n_tokens, "token_ids", "round_trip"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rule ensemble and return each document's quality score and main rejection reason."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(*QUALITY_HOLDOUT)
    model = fit_rule_ensemble(
        documents, read_table(spark, data_dir, LABELS).filter(~held_out)
    )
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "objection"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its assignment if one more shard were added."""
    text_bytes = text_or_empty().cast("binary")
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key("doc_id", build_uniform_tree(SHARDS + 1))
    return assign_shards(records, build_uniform_tree(SHARDS)).withColumn(
        "grown_shard", shard_after_resize
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of known-pattern matches."""
    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            rank = F.array_position(F.lit([*pattern_kinds, ENTROPY]), span.kind)
            text = F.concat_ws(":", span.kind, span.start, span.end)
            return F.struct(
                span.start.alias("start"), rank.alias("rank"), text.alias("text")
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len([x FOR x IN regexp_extract_all(body, '(?i)(password|passwd|secret|token|api_?key)'
            || '["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2) IF length(x) >= 6])
         AS n_assign,
       len(regexp_extract_all(body, 'AKIA[A-Z0-9]{16,}')) AS n_access,
       len(regexp_extract_all(body, '[0-9a-f]{24,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in training sequences of 2,048 words."""
    return pack_documents(read_documents(spark, data_dir))
