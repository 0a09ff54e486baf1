"""Jobs `(spark, tables_dir) -> DataFrame` that apply the text operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import bpe, extraction, jaccard, languages, licenses, passages, quality, secrets, sharding, suffixes, token_counts, whitening
from fleetlake.session import run_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in one of 40 shuffled shards; the document id and the shard count decide the shard."""
    docs, n = _table(spark, tables, "documents"), 40
    path = run_dir(spark, "shards")
    sharding.write_shuffled_shards(docs, path, "doc_id", n)
    rows = sharding.read_shards(spark, path, docs.schema)
    text = F.coalesce("record.text", F.lit(""))
    return rows.select(
        "record.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        sharding.shard_of("record.doc_id", n + 1).alias("grown_shard"),
    )


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document stand in 10-word windows of benchmark items, and in which items."""
    found = suffixes.find_test_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "found.longest",
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: counts of the known shapes and all spans."""
    found = secrets.find_secrets(_table(spark, tables, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "literal")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"), F.sha2(line(known), 256).alias("base_sha256"), line(F.col("spans")).alias("spans")
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones; `held_out` marks the rest."""
    docs = _table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.fit_languages(docs.where(~held_out))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), F.col("language.language").alias("lang_pred"), "language.score")


def token_round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to.

    `tokenizers` is the folder of tokenizer files, TOKENIZER_DIR by default.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = bpe.encode_texts(_table(spark, tables, "documents").select("doc_id", "text"), file)
    line = F.btrim(F.replace(F.col("ids").cast("string"), F.lit(", "), F.lit(" ")), F.lit("[]"))  # no string object for each id
    return bpe.decode_ids(docs, file).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(line, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 1,024 tokens."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(_table(spark, tables, "documents"), file)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and labels of each document."""
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = licenses.find_licenses(_table(spark, tables, "documents"), phrases)
    starts, base, ruled = F.col("licenses.places.start"), F.col("licenses.places.label"), F.col("licenses.detections.label")
    line = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        F.col("licenses.n_words").cast("long").alias("n_words"),
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        line(base).alias("base_labels"),
        line(F.concat(base, ruled)).alias("labels"),
        F.coalesce(F.array_max(F.concat("licenses.detections.score", F.transform(base, lambda _: F.lit(0.7)))), F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Quality signals of each document and whether to keep it; labelled good documents set the cutoffs by language."""
    path = run_dir(spark, "signals")
    quality.measure(_table(spark, tables, "documents"), keep=("doc_id", "lang")).write.parquet(path)
    measured = spark.read.parquet(path)
    labels = _table(spark, tables, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    judged = quality.apply_cutoffs(measured, quality.fit_cutoffs(measured, labels.where("quality = 1")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), (~base_failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules"
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Documents linked by at least 75 % of their five-word shingles, as connected groups."""
    found = jaccard.similar_groups(_table(spark, tables, "documents"))
    return found.select("doc_id", "n_shingles", F.col("group").alias("component_id"))


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with another document."""
    found = passages.repeated_passages(_table(spark, tables, "documents"))
    return found.withColumnRenamed("group", "group_id")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding along the 32 strongest components of all embeddings, scaled to unit variance.

    Entries are whole numbers, 64 to a unit, so that sums and deviations are exact.
    """
    vectors = whitening.usable(_table(spark, tables, "embeddings"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = vectors.select("vec_id", whole.alias("embedding"))
    model = whitening.fit_whitening(vectors, components=32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = whitening.identity_error(vectors, model)
    n, sums = F.lit(model.n).cast("long"), F.lit([int(s) for s in model.sums])
    apart = F.zip_with("embedding", sums, lambda x, s: n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x)
    explained = F.lit([float(e) for e in model.variances / model.total])
    rows = whitening.whiten(vectors, model).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened", F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, tables, "pages")
    found = extraction.extract_text(pages, extraction.fit_block_odds(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
